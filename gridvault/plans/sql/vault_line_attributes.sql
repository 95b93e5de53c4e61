-- needs: line_attr
SELECT * FROM line_attr
