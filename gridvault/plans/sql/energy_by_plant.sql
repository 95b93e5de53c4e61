-- needs: facts
SELECT f.hash_key_power_plant,
       (SELECT plant_name FROM dim_power_plant p WHERE p.hash_key_power_plant = f.hash_key_power_plant
        ORDER BY p.start_date DESC LIMIT 1) AS plant_name,
       CAST(sum(f.generation_output_mw) AS DOUBLE) / 2 AS energy_mwh, count(*) AS n_readings
FROM fact_energy_generation f
GROUP BY f.hash_key_power_plant
HAVING count(f.generation_output_mw) > 0
