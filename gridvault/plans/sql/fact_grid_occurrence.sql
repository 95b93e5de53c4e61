-- needs: facts
SELECT * FROM fact_grid_occurrence
