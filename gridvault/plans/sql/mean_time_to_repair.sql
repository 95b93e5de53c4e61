-- needs: facts
SELECT asset_kind, occurrence_category, count(*) AS n_tickets, avg(CAST(d AS DOUBLE)) AS avg_minutes,
       max(d) AS max_minutes
FROM (SELECT CASE WHEN f.sk_power_plant IS NOT NULL THEN 'power_plant' WHEN f.sk_substation IS NOT NULL THEN 'substation'
                  ELSE 'transmission_line' END AS asset_kind,
             t.occurrence_category, f.occurrence_id, max(f.duration_minutes) AS d
      FROM fact_grid_occurrence f JOIN dim_occurrence_type t USING (sk_occurrence_type)
      WHERE f.sk_junk_flags = 9 AND f.duration_minutes IS NOT NULL GROUP BY ALL)
GROUP BY ALL
