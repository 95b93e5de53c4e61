-- needs: facts
SELECT sk_date, state_code, sum(gen) AS generation_mwh, sum(imp) AS import_mwh, sum(exp) AS export_mwh, sum(load) AS load_mwh,
       sum(loss) AS losses_mwh, sum(gen) + sum(imp) - sum(exp) - sum(load) - sum(loss) AS balance_mwh
FROM (
  SELECT f.sk_date, s.state_code, 24 * avg(CAST(generation_output_mw AS DOUBLE)) AS gen, 0.0 AS imp, 0.0 AS exp, 0.0 AS load, 0.0 AS loss
  FROM fact_energy_generation f LEFT JOIN dim_state s USING (sk_state)
  WHERE generation_output_mw IS NOT NULL GROUP BY f.sk_date, s.state_code, f.hash_key_power_plant
  UNION ALL
  SELECT f.sk_date, s.state_code, 0, 0, 0, 24 * avg(CAST(system_load_mw AS DOUBLE)), 0
  FROM fact_power_system_monitoring f JOIN dim_substation d USING (sk_substation) LEFT JOIN dim_state s ON s.sk_state = f.sk_state
  WHERE system_load_mw IS NOT NULL GROUP BY f.sk_date, s.state_code, d.hash_key_substation
  UNION ALL
  SELECT sk_date, CASE part WHEN 'import' THEN destination ELSE origin END, 0, CASE part WHEN 'import' THEN flow ELSE 0 END,
         CASE part WHEN 'export' THEN flow ELSE 0 END, 0, CASE part WHEN 'loss' THEN loss ELSE 0 END
  FROM (SELECT f.sk_date, d.hash_key_transmission_line, o.state_code AS origin, t.state_code AS destination,
               24 * avg(CAST(power_flow_mw AS DOUBLE)) AS flow, 24 * avg(CAST(losses_mw AS DOUBLE)) AS loss
        FROM fact_energy_transmission f JOIN dim_transmission_line d USING (sk_transmission_line)
        LEFT JOIN latest_endpoint eo ON eo.hash_key_transmission_line = d.hash_key_transmission_line AND eo.role_code = 'ORIGIN'
        LEFT JOIN latest_state so ON so.hash_key_asset = eo.hash_key_substation
        LEFT JOIN dim_state o ON o.hash_key_state = so.hash_key_state
        LEFT JOIN latest_endpoint et ON et.hash_key_transmission_line = d.hash_key_transmission_line AND et.role_code = 'DESTINATION'
        LEFT JOIN latest_state st ON st.hash_key_asset = et.hash_key_substation
        LEFT JOIN dim_state t ON t.hash_key_state = st.hash_key_state
        GROUP BY ALL), (VALUES ('import'), ('export'), ('loss')) p(part)
  WHERE CASE part WHEN 'loss' THEN loss IS NOT NULL ELSE flow IS NOT NULL AND origin IS DISTINCT FROM destination END)
GROUP BY sk_date, state_code
