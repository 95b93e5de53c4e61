-- needs: facts
SELECT CAST(row_number() OVER (ORDER BY loss_ratio DESC NULLS LAST, hash_key_transmission_line) AS INTEGER) AS rank,
       hash_key_transmission_line, loss_ratio, peak_to_avg,
       (SELECT state_name FROM dim_state s WHERE s.sk_state = a.last_state) AS origin_state_name
FROM (SELECT d.hash_key_transmission_line,
             CASE WHEN sum(CASE WHEN power_flow_mw IS NOT NULL AND losses_mw IS NOT NULL THEN power_flow_mw END) <> 0
                  THEN CAST(sum(CASE WHEN power_flow_mw IS NOT NULL AND losses_mw IS NOT NULL THEN losses_mw END) AS DOUBLE)
                       / CAST(sum(CASE WHEN power_flow_mw IS NOT NULL AND losses_mw IS NOT NULL THEN power_flow_mw END) AS DOUBLE)
             END AS loss_ratio,
             CASE WHEN avg(CAST(power_flow_mw AS DOUBLE)) <> 0
                  THEN CAST(max(power_flow_mw) AS DOUBLE) / avg(CAST(power_flow_mw AS DOUBLE)) END AS peak_to_avg,
             arg_max(f.sk_state, CAST(f.sk_date AS BIGINT) * 10000 + f.sk_time_of_day) AS last_state
      FROM fact_energy_transmission f JOIN dim_transmission_line d USING (sk_transmission_line)
      GROUP BY 1) a
QUALIFY rank <= 10
