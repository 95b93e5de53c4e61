-- needs: facts
SELECT * FROM fact_maintenance
