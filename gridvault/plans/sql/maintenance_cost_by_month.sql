-- needs: facts
SELECT maintenance_category, month, count(*) AS n_orders,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS total_cost,
       CAST(coalesce(sum(planned), 0) AS DECIMAL(16,2)) AS planned_hours,
       CAST(coalesce(sum(actual), 0) AS DECIMAL(16,2)) AS actual_hours,
       CASE WHEN sum(planned) FILTER (WHERE planned IS NOT NULL AND actual IS NOT NULL) <> 0 THEN
         100 * CAST(sum(actual - planned) FILTER (WHERE planned IS NOT NULL AND actual IS NOT NULL) AS DOUBLE)
         / CAST(sum(planned) FILTER (WHERE planned IS NOT NULL AND actual IS NOT NULL) AS DOUBLE) END AS overrun_pct
FROM (SELECT t.maintenance_category, date_trunc('month', strptime(CAST(f.sk_date AS VARCHAR), '%Y%m%d'))::DATE AS month,
             f.work_order_number, max(f.cost) AS cost, max(f.planned_duration_hours) AS planned,
             max(f.actual_duration_hours) AS actual
      FROM fact_maintenance f JOIN dim_maintenance_type t USING (sk_maintenance_type) GROUP BY ALL)
GROUP BY ALL
