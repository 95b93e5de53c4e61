-- needs: dims
SELECT * FROM dim_power_plant
