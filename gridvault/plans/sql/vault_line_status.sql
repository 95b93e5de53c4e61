-- needs: line_status
SELECT * FROM line_status
