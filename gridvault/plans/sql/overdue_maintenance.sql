-- needs: facts
SELECT t.maintenance_category, t.priority_level, count(DISTINCT f.work_order_number) AS n_overdue,
       count(*) AS n_assets
FROM fact_maintenance f JOIN dim_maintenance_type t USING (sk_maintenance_type)
WHERE f.sk_junk_flags = 21
GROUP BY ALL
