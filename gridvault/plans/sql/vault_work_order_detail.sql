-- needs: wo_detail
SELECT * FROM wo_detail
