-- needs: facts
SELECT hash_key_power_plant, period, period_start,
       CAST(sum(generation_output_mw) AS DOUBLE) / 2 AS energy_mwh,
       avg(CAST(generation_output_mw AS DOUBLE)) AS avg_output_mw,
       avg(CAST(available_capacity_mw AS DOUBLE)) AS avg_available_mw,
       CASE WHEN sum(CASE WHEN generation_output_mw IS NOT NULL THEN installed_capacity_mw END) <> 0
            THEN 100 * CAST(sum(CASE WHEN installed_capacity_mw IS NOT NULL THEN generation_output_mw END) AS DOUBLE)
                 / CAST(sum(CASE WHEN generation_output_mw IS NOT NULL THEN installed_capacity_mw END) AS DOUBLE)
       END AS capacity_factor_pct
FROM (SELECT *, 'day' AS period, strptime(CAST(sk_date AS VARCHAR), '%Y%m%d')::DATE AS period_start
      FROM fact_energy_generation
      UNION ALL
      SELECT *, 'month', date_trunc('month', strptime(CAST(sk_date AS VARCHAR), '%Y%m%d'))::DATE
      FROM fact_energy_generation)
GROUP BY ALL
