-- needs: facts
SELECT CAST(row_number() OVER (ORDER BY n_serious DESC, affected_load_mw DESC, hash_key_substation) AS INTEGER) AS rank,
       hash_key_substation,
       (SELECT substation_name FROM dim_substation d WHERE d.hash_key_substation = a.hash_key_substation
        ORDER BY d.start_date DESC LIMIT 1) AS substation_name,
       n_serious, affected_load_mw
FROM (SELECT hash_key_substation, count(*) AS n_serious,
             CAST(sum(coalesce(load, 0)) AS DECIMAL(20,2)) AS affected_load_mw
      FROM (SELECT DISTINCT d.hash_key_substation, f.occurrence_id, f.affected_load_mw AS load
            FROM fact_grid_occurrence f JOIN dim_substation d USING (sk_substation)
            JOIN dim_occurrence_type t USING (sk_occurrence_type)
            WHERE t.severity_level IN ('High', 'Critical'))
      GROUP BY 1) a
QUALIFY rank <= 10
