-- needs: occ_detail
SELECT * FROM occ_detail
