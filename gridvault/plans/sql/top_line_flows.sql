-- needs: facts
SELECT CAST(row_number() OVER (ORDER BY avg_flow_mw DESC, hash_key_transmission_line) AS INTEGER) AS rank,
       hash_key_transmission_line,
       (SELECT line_code FROM dim_transmission_line d WHERE d.hash_key_transmission_line = a.hash_key_transmission_line
        ORDER BY d.start_date DESC LIMIT 1) AS line_code,
       avg_flow_mw, peak_flow_mw, n_readings
FROM (SELECT d.hash_key_transmission_line, avg(CAST(f.power_flow_mw AS DOUBLE)) AS avg_flow_mw,
             max(f.power_flow_mw) AS peak_flow_mw, count(*) AS n_readings
      FROM fact_energy_transmission f JOIN dim_transmission_line d USING (sk_transmission_line)
      WHERE f.power_flow_mw IS NOT NULL GROUP BY 1) a
QUALIFY rank <= 10
