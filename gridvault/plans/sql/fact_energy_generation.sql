-- needs: facts
SELECT * EXCLUDE (installed_capacity_mw, hash_key_power_plant) FROM fact_energy_generation
