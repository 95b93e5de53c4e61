-- needs: facts
SELECT p.plant_type, (f.sk_time_of_day // 60) BETWEEN 18 AND 20 AS peak_period,
       coalesce(CAST(sum(f.generation_output_mw) AS DOUBLE) / 2, 0) AS energy_mwh,
       avg(CAST(f.capacity_factor_pct AS DOUBLE)) AS avg_capacity_factor_pct, count(*) AS n_readings
FROM fact_energy_generation f JOIN dim_power_plant p USING (sk_power_plant)
GROUP BY ALL
