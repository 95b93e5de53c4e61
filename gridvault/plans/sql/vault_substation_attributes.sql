-- needs: sub_attr
SELECT * FROM sub_attr
