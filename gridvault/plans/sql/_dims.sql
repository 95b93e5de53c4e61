-- needs: pp_attr pp_status sub_attr sub_status line_attr line_status state_links line_links
dim_state AS (
  SELECT sha256(state_code) AS hash_key_state,
         CAST(row_number() OVER (ORDER BY sha256(state_code)) AS INTEGER) AS sk_state,
         state_code, state_name, control_area
  FROM grid_state),
dim_occurrence_type AS (
  SELECT sha256(type_code) AS hash_key_occurrence_type,
         CAST(row_number() OVER (ORDER BY sha256(type_code)) AS INTEGER) AS sk_occurrence_type,
         category AS occurrence_category, subtype AS occurrence_subtype, severity_level
  FROM occurrence_type),
dim_maintenance_type AS (
  SELECT sha256(type_code) AS hash_key_maintenance_type,
         CAST(row_number() OVER (ORDER BY sha256(type_code)) AS INTEGER) AS sk_maintenance_type,
         category AS maintenance_category, subtype AS maintenance_subtype, priority_level
  FROM maintenance_type),
-- The Type 2 dimensions are told day by day: what was known of an asset on each day, and on which days
-- that differs from the day before.
pp_day AS (
  SELECT hk, CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT hash_key_power_plant AS hk, start_date AS d FROM pp_attr UNION ALL SELECT hash_key_power_plant, start_date FROM pp_status)
  GROUP BY hk),
pp_known AS (
  SELECT t.hk, t.day, a, s.status, {'capacity': a.installed_capacity_mw, 'operator': a.operator_name, 'status': s.status} AS tracked
  FROM pp_day t
  LEFT JOIN pp_attr a ON a.hash_key_power_plant = t.hk AND t.day >= a.start_date AND t.day < coalesce(a.end_date, DATE '9999-12-31')
  LEFT JOIN pp_status s ON s.hash_key_power_plant = t.hk AND t.day >= s.start_date AND t.day < coalesce(s.end_date, DATE '9999-12-31')),
pp_begin AS (
  SELECT k.hk, k.day FROM pp_known k LEFT JOIN pp_known y ON y.hk = k.hk AND y.day = k.day - 1
  WHERE y.hk IS NULL OR y.tracked IS DISTINCT FROM k.tracked),
pp_span AS (
  SELECT b.hk, b.day AS start_date, min(n.day) AS end_date
  FROM pp_begin b LEFT JOIN pp_begin n ON n.hk = b.hk AND n.day > b.day GROUP BY ALL),
pp_version AS (
  SELECT s.hk, s.start_date, s.end_date, k.a, k.status
  FROM pp_span s JOIN (SELECT hk, max(day) AS last_day FROM pp_day GROUP BY hk) e USING (hk)
  JOIN pp_known k ON k.hk = s.hk AND k.day = coalesce(s.end_date - 1, e.last_day)),
dim_power_plant AS (
  SELECT v.hk AS hash_key_power_plant, v.start_date,
         CAST(row_number() OVER (ORDER BY v.hk, v.start_date) AS INTEGER) AS sk_power_plant,
         v.a.plant_name, v.a.plant_type, v.a.installed_capacity_mw, v.a.commissioning_date, v.a.operator_name,
         ds.state_name, v.status, v.end_date, ds.sk_state
  FROM pp_version v LEFT JOIN latest_state ls ON ls.hash_key_asset = v.hk
  LEFT JOIN dim_state ds ON ds.hash_key_state = ls.hash_key_state),
sub_day AS (
  SELECT hk, CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT hash_key_substation AS hk, start_date AS d FROM sub_attr UNION ALL SELECT hash_key_substation, start_date FROM sub_status)
  GROUP BY hk),
sub_known AS (
  SELECT t.hk, t.day, a, s.status, {'voltage': a.voltage_level_kv, 'status': s.status} AS tracked
  FROM sub_day t
  LEFT JOIN sub_attr a ON a.hash_key_substation = t.hk AND t.day >= a.start_date AND t.day < coalesce(a.end_date, DATE '9999-12-31')
  LEFT JOIN sub_status s ON s.hash_key_substation = t.hk AND t.day >= s.start_date AND t.day < coalesce(s.end_date, DATE '9999-12-31')),
sub_begin AS (
  SELECT k.hk, k.day FROM sub_known k LEFT JOIN sub_known y ON y.hk = k.hk AND y.day = k.day - 1
  WHERE y.hk IS NULL OR y.tracked IS DISTINCT FROM k.tracked),
sub_span AS (
  SELECT b.hk, b.day AS start_date, min(n.day) AS end_date
  FROM sub_begin b LEFT JOIN sub_begin n ON n.hk = b.hk AND n.day > b.day GROUP BY ALL),
sub_version AS (
  SELECT s.hk, s.start_date, s.end_date, k.a, k.status
  FROM sub_span s JOIN (SELECT hk, max(day) AS last_day FROM sub_day GROUP BY hk) e USING (hk)
  JOIN sub_known k ON k.hk = s.hk AND k.day = coalesce(s.end_date - 1, e.last_day)),
dim_substation AS (
  SELECT v.hk AS hash_key_substation, v.start_date,
         CAST(row_number() OVER (ORDER BY v.hk, v.start_date) AS INTEGER) AS sk_substation,
         v.a.substation_name, v.a.voltage_level_kv, v.a.substation_type, ds.state_name, v.status, v.end_date, ds.sk_state
  FROM sub_version v LEFT JOIN latest_state ls ON ls.hash_key_asset = v.hk
  LEFT JOIN dim_state ds ON ds.hash_key_state = ls.hash_key_state),
line_day AS (
  SELECT hk, CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT hash_key_transmission_line AS hk, start_date AS d FROM line_attr UNION ALL SELECT hash_key_transmission_line, start_date FROM line_status)
  GROUP BY hk),
line_known AS (
  SELECT t.hk, t.day, a, s.status, {'voltage': a.voltage_level_kv, 'status': s.status} AS tracked
  FROM line_day t
  LEFT JOIN line_attr a ON a.hash_key_transmission_line = t.hk AND t.day >= a.start_date AND t.day < coalesce(a.end_date, DATE '9999-12-31')
  LEFT JOIN line_status s ON s.hash_key_transmission_line = t.hk AND t.day >= s.start_date AND t.day < coalesce(s.end_date, DATE '9999-12-31')),
line_begin AS (
  SELECT k.hk, k.day FROM line_known k LEFT JOIN line_known y ON y.hk = k.hk AND y.day = k.day - 1
  WHERE y.hk IS NULL OR y.tracked IS DISTINCT FROM k.tracked),
line_span AS (
  SELECT b.hk, b.day AS start_date, min(n.day) AS end_date
  FROM line_begin b LEFT JOIN line_begin n ON n.hk = b.hk AND n.day > b.day GROUP BY ALL),
line_version AS (
  SELECT s.hk, s.start_date, s.end_date, k.a, k.status
  FROM line_span s JOIN (SELECT hk, max(day) AS last_day FROM line_day GROUP BY hk) e USING (hk)
  JOIN line_known k ON k.hk = s.hk AND k.day = coalesce(s.end_date - 1, e.last_day)),
line_end AS (
  SELECT v.hk, v.start_date, e.role_code, s.substation_name
  FROM line_version v
  JOIN (SELECT hash_key_transmission_line AS hk, start_date AS d FROM line_attr
        UNION ALL SELECT hash_key_transmission_line, start_date FROM line_status) c
    ON c.hk = v.hk AND c.d >= v.start_date AND c.d < coalesce(v.end_date, DATE '9999-12-31')
  JOIN latest_endpoint e ON e.hash_key_transmission_line = v.hk
  JOIN dim_substation s ON s.hash_key_substation = e.hash_key_substation
  GROUP BY v.hk, v.start_date, e.role_code, s.substation_name, s.start_date, s.end_date
  HAVING max(c.d) >= s.start_date AND max(c.d) < coalesce(s.end_date, DATE '9999-12-31')),
dim_transmission_line AS (
  SELECT v.hk AS hash_key_transmission_line, v.start_date,
         CAST(row_number() OVER (ORDER BY v.hk, v.start_date) AS INTEGER) AS sk_transmission_line,
         v.a.line_code, v.a.voltage_level_kv, v.a.length_km, v.a.circuit_type,
         o.substation_name AS origin_substation_name, d.substation_name AS destination_substation_name,
         v.a.origin_latitude, v.a.origin_longitude, v.a.destination_latitude, v.a.destination_longitude,
         v.a.midpoint_latitude, v.a.midpoint_longitude, v.status, v.end_date
  FROM line_version v
  LEFT JOIN line_end o ON o.hk = v.hk AND o.start_date = v.start_date AND o.role_code = 'ORIGIN'
  LEFT JOIN line_end d ON d.hk = v.hk AND d.start_date = v.start_date AND d.role_code = 'DESTINATION')
