-- needs: facts
SELECT count(*) AS n_tickets, avg(CAST(d AS DOUBLE)) AS avg_duration_minutes
FROM (SELECT f.occurrence_id, max(f.duration_minutes) AS d
      FROM fact_grid_occurrence f JOIN dim_occurrence_type t USING (sk_occurrence_type)
      WHERE t.occurrence_category = 'Outage' AND f.duration_minutes IS NOT NULL GROUP BY 1)
