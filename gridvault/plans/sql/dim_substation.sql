-- needs: dims
SELECT * FROM dim_substation
