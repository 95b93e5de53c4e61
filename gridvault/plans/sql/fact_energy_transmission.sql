-- needs: facts
SELECT * FROM fact_energy_transmission
