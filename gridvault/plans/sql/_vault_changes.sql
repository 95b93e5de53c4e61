-- needs: load_ts pp_attr pp_status sub_attr sub_status line_attr line_status occ_detail wo_detail state_links line_links event_links asset_codes
fold_steps AS (
  SELECT 'sat_power_plant_attributes' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM pp_attr_fold f JOIN pp_attr_seq s ON s.hk = f.hk AND s.i = f.i
  UNION ALL SELECT 'sat_power_plant_status' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM pp_status_fold f JOIN pp_status_seq s ON s.hk = f.hk AND s.i = f.i
  UNION ALL SELECT 'sat_substation_attributes' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM sub_attr_fold f JOIN sub_attr_seq s ON s.hk = f.hk AND s.i = f.i
  UNION ALL SELECT 'sat_substation_status' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM sub_status_fold f JOIN sub_status_seq s ON s.hk = f.hk AND s.i = f.i
  UNION ALL SELECT 'sat_line_attributes' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM line_attr_fold f JOIN line_attr_seq s ON s.hk = f.hk AND s.i = f.i
  UNION ALL SELECT 'sat_line_status' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM line_status_fold f JOIN line_status_seq s ON s.hk = f.hk AND s.i = f.i
  UNION ALL SELECT 'sat_occurrence_detail' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM occ_detail_fold f JOIN occ_detail_seq s ON s.hk = f.hk AND s.i = f.i
  UNION ALL SELECT 'sat_work_order_detail' AS target, f.hk, f.action, f.i, f.open_start, f.prior_start, s.extracted_at
  FROM wo_detail_fold f JOIN wo_detail_seq s ON s.hk = f.hk AND s.i = f.i),
delivered AS (
  SELECT CASE r.asset_type WHEN 'plant' THEN 'sat_gen_reading' WHEN 'substation' THEN 'sat_substation_measurement'
                           ELSE 'sat_line_measurement' END AS target, c.hk, r.moment, r.day, r.told
  FROM (
    SELECT 'plant' AS asset_type, plant_id AS asset_id, reading_timestamp AS moment, CAST(received_at AS DATE) AS day,
           CAST(row(generation_output_mw, available_capacity_mw) AS VARCHAR) AS told
    FROM generation_reading
    QUALIFY row_number() OVER (PARTITION BY plant_id, moment, day ORDER BY received_at DESC, reading_id DESC) = 1
    UNION ALL
    SELECT asset_type, asset_id, reading_timestamp AS moment, CAST(received_at AS DATE) AS day,
           CASE asset_type WHEN 'substation' THEN CAST(row(frequency_hz, voltage_kv, system_load_mw, reliability_index) AS VARCHAR)
                           ELSE CAST(row(power_flow_mw, losses_mw, frequency_hz, voltage_kv) AS VARCHAR) END AS told
    FROM measurement WHERE asset_type IN ('substation', 'transmission_line')
    QUALIFY row_number() OVER (PARTITION BY asset_type, asset_id, moment, day ORDER BY received_at DESC, measurement_id DESC) = 1) r
  JOIN asset_codes c USING (asset_type, asset_id)
  UNION ALL
  SELECT CASE s.asset_type WHEN 'plant' THEN 'sat_power_plant_daily_snapshot' WHEN 'substation' THEN 'sat_substation_daily_snapshot'
                           ELSE 'sat_line_daily_snapshot' END, c.hk, s.moment, s.day, s.told
  FROM (
    SELECT asset_type, asset_id, CAST(snapshot_date AS TIMESTAMP) AS moment, CAST(received_at AS DATE) AS day,
           CAST(row(availability_pct, in_operation_flag) AS VARCHAR) AS told
    FROM asset_status
    QUALIFY row_number() OVER (PARTITION BY asset_type, asset_id, moment, day ORDER BY received_at DESC) = 1) s
  JOIN asset_codes c USING (asset_type, asset_id)),
vault_changes AS (
  SELECT target, hk AS hash_key, CAST(open_start AS TIMESTAMP) AS valid_from, extracted_at AS loaded_at,
         CASE action WHEN 'insert' THEN 'inserted' ELSE 'updated' END AS action
  FROM fold_steps WHERE action IN ('insert', 'overwrite')
  UNION ALL SELECT target, hk, CAST(prior_start AS TIMESTAMP), extracted_at, 'closed'
  FROM fold_steps WHERE action = 'insert' AND prior_start IS NOT NULL
  UNION ALL SELECT target, hk, moment, CAST(day AS TIMESTAMP), CASE WHEN before IS NULL THEN 'inserted' ELSE 'updated' END
  FROM (SELECT *, lag(told) OVER (PARTITION BY target, hk, moment ORDER BY day) AS before FROM delivered)
  WHERE before IS DISTINCT FROM told
  UNION ALL SELECT 'hub_state', sha256(state_code), NULL, NULL, 'inserted' FROM grid_state
  UNION ALL SELECT 'sat_state_attributes', sha256(state_code), NULL, NULL, 'inserted' FROM grid_state
  UNION ALL SELECT t, sha256(type_code), NULL, NULL, 'inserted'
  FROM occurrence_type, (VALUES ('hub_occurrence_type'), ('sat_occurrence_type_attributes')) x(t)
  UNION ALL SELECT t, sha256(type_code), NULL, NULL, 'inserted'
  FROM maintenance_type, (VALUES ('hub_maintenance_type'), ('sat_maintenance_type_attributes')) x(t)
  UNION ALL SELECT 'hub_power_plant', sha256(plant_code), NULL, min(extracted_at), 'inserted' FROM plant GROUP BY plant_code
  UNION ALL SELECT 'hub_substation', sha256(substation_code), NULL, min(extracted_at), 'inserted' FROM substation GROUP BY substation_code
  UNION ALL SELECT 'hub_transmission_line', sha256(line_code), NULL, min(extracted_at), 'inserted' FROM transmission_line GROUP BY line_code
  UNION ALL SELECT 'hub_occurrence', sha256(ticket_number), NULL, min(extracted_at), 'inserted' FROM occurrence GROUP BY ticket_number
  UNION ALL SELECT 'hub_work_order', sha256(order_number), NULL, min(extracted_at), 'inserted' FROM work_order GROUP BY order_number
  UNION ALL SELECT 'link_' || link_kind, hash_key_link, NULL, load_date, 'inserted' FROM state_links
  UNION ALL SELECT 'link_transmission_line_substation', hash_key_link, NULL, load_date, 'inserted' FROM line_links
  UNION ALL SELECT 'link_occurrence_' || asset_kind, hash_key_link, NULL, load_date, 'inserted' FROM occ_links
  UNION ALL SELECT 'link_work_order_' || asset_kind, hash_key_link, NULL, load_date, 'inserted' FROM wo_links)
