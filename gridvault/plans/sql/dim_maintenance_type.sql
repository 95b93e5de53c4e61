-- needs: dims
SELECT * FROM dim_maintenance_type
