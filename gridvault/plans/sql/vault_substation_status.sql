-- needs: sub_status
SELECT * FROM sub_status
