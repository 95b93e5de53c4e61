-- needs: pp_attr
SELECT * FROM pp_attr
