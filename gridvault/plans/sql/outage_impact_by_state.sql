-- needs: facts
SELECT state_name, sk_date, count(*) AS n_tickets, CAST(coalesce(sum(load), 0) AS DECIMAL(20,2)) AS affected_load_mw,
       CAST(coalesce(sum(customers), 0) AS BIGINT) AS customers_affected
FROM (SELECT s.state_name, f.sk_date, f.occurrence_id, max(f.affected_load_mw) AS load,
             max(f.customers_affected) AS customers
      FROM fact_grid_occurrence f LEFT JOIN dim_state s ON s.sk_state = f.sk_state GROUP BY ALL)
GROUP BY ALL
