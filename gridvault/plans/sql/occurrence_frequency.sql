-- needs: facts
SELECT t.hash_key_occurrence_type, t.occurrence_category, t.occurrence_subtype, t.severity_level,
       count(DISTINCT f.occurrence_id) AS n_tickets
FROM fact_grid_occurrence f JOIN dim_occurrence_type t USING (sk_occurrence_type)
GROUP BY ALL
