-- needs: dims
SELECT * FROM dim_state
