-- needs: facts
SELECT sk_date, energy_mwh, energy_mwh - lag(energy_mwh) OVER (ORDER BY sk_date) AS change_mwh,
       CASE WHEN lag(energy_mwh) OVER (ORDER BY sk_date) <> 0
            THEN 100 * (energy_mwh - lag(energy_mwh) OVER (ORDER BY sk_date)) / lag(energy_mwh) OVER (ORDER BY sk_date)
       END AS change_pct
FROM (SELECT sk_date, coalesce(CAST(sum(generation_output_mw) AS DOUBLE) / 2, 0) AS energy_mwh
      FROM fact_energy_generation GROUP BY sk_date)
