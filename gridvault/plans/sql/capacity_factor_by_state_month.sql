-- needs: facts
SELECT s.state_name, p.plant_type, date_trunc('month', strptime(CAST(f.sk_date AS VARCHAR), '%Y%m%d'))::DATE AS month,
       CAST(sum(f.generation_output_mw) AS DOUBLE) / 2 AS energy_mwh,
       CASE WHEN sum(CASE WHEN f.generation_output_mw IS NOT NULL THEN p.installed_capacity_mw END) <> 0
            THEN 100 * CAST(sum(f.generation_output_mw) AS DOUBLE)
                 / CAST(sum(CASE WHEN f.generation_output_mw IS NOT NULL THEN p.installed_capacity_mw END) AS DOUBLE)
       END AS capacity_factor_pct,
       count(DISTINCT p.hash_key_power_plant) AS n_plants
FROM fact_energy_generation f JOIN dim_power_plant p USING (sk_power_plant)
LEFT JOIN dim_state s ON s.sk_state = f.sk_state
GROUP BY ALL
