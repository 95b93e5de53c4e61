-- needs: facts
SELECT sk_date, state_name, energy_mwh,
       CASE WHEN sum(energy_mwh) OVER (PARTITION BY sk_date) <> 0
            THEN 100 * energy_mwh / sum(energy_mwh) OVER (PARTITION BY sk_date) END AS share_pct,
       CAST(row_number() OVER (PARTITION BY sk_date ORDER BY energy_mwh DESC, state_name ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT f.sk_date, s.state_name, coalesce(CAST(sum(f.generation_output_mw) AS DOUBLE) / 2, 0) AS energy_mwh
      FROM fact_energy_generation f LEFT JOIN dim_state s ON s.sk_state = f.sk_state GROUP BY ALL)
