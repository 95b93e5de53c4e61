-- needs: facts
SELECT o.state_code AS origin_state_code, dd.state_code AS destination_state_code,
       count(DISTINCT d.hash_key_transmission_line) AS n_lines, avg(CAST(f.power_flow_mw AS DOUBLE)) AS avg_flow_mw,
       CAST(coalesce(sum(f.losses_mw), 0) AS DECIMAL(22,2)) AS total_losses_mw
FROM fact_energy_transmission f JOIN dim_transmission_line d USING (sk_transmission_line)
LEFT JOIN latest_endpoint eo ON eo.hash_key_transmission_line = d.hash_key_transmission_line AND eo.role_code = 'ORIGIN'
LEFT JOIN latest_state so ON so.hash_key_asset = eo.hash_key_substation
LEFT JOIN dim_state o ON o.hash_key_state = so.hash_key_state
LEFT JOIN latest_endpoint ed ON ed.hash_key_transmission_line = d.hash_key_transmission_line AND ed.role_code = 'DESTINATION'
LEFT JOIN latest_state sd ON sd.hash_key_asset = ed.hash_key_substation
LEFT JOIN dim_state dd ON dd.hash_key_state = sd.hash_key_state
GROUP BY ALL
