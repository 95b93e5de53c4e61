-- needs: dims
SELECT * FROM dim_occurrence_type
