-- needs: pp_status
SELECT * FROM pp_status
