-- needs: dims
SELECT * FROM dim_transmission_line
