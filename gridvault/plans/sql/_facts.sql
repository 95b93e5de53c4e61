-- needs: dims readings snapshots event_links occ_detail wo_detail
asset_versions AS (
  SELECT 'power_plant' AS asset_kind, hash_key_power_plant AS hk, start_date, end_date, 0 AS kind_code,
         sk_power_plant, CAST(NULL AS INTEGER) AS sk_substation, CAST(NULL AS INTEGER) AS sk_transmission_line,
         sk_state, installed_capacity_mw, commissioning_date
  FROM dim_power_plant
  UNION ALL
  SELECT 'substation', hash_key_substation, start_date, end_date, 1, NULL, sk_substation, NULL, sk_state, NULL, NULL
  FROM dim_substation
  UNION ALL
  SELECT 'transmission_line', hash_key_transmission_line, start_date, end_date, 2, NULL, NULL, sk_transmission_line,
         NULL, NULL, NULL
  FROM dim_transmission_line),
line_state AS (
  SELECT e.hash_key_transmission_line AS hk, s.start_date, s.end_date, s.sk_state
  FROM latest_endpoint e JOIN dim_substation s ON s.hash_key_substation = e.hash_key_substation
  WHERE e.role_code = 'ORIGIN'),
fact_energy_generation AS (
  SELECT CAST(strftime(r.reading_timestamp, '%Y%m%d') AS INTEGER) AS sk_date,
         CAST(hour(r.reading_timestamp) * 60 + minute(r.reading_timestamp) AS INTEGER) AS sk_time_of_day,
         v.sk_power_plant, v.sk_state, r.generation_output_mw, r.available_capacity_mw,
         CASE WHEN v.installed_capacity_mw <> 0 AND r.generation_output_mw IS NOT NULL THEN
           CAST(CAST(sign(r.generation_output_mw) * sign(v.installed_capacity_mw)
                     * ((abs(CAST(r.generation_output_mw * 100 AS BIGINT)) * 2000000
                         + abs(CAST(v.installed_capacity_mw * 100 AS BIGINT)))
                        // (2 * abs(CAST(v.installed_capacity_mw * 100 AS BIGINT)))) AS DECIMAL(18,0)) / 10000
                AS DECIMAL(7,4)) END AS capacity_factor_pct,
         v.installed_capacity_mw, r.hash_key_power_plant
  FROM gen_sat r JOIN asset_versions v
    ON v.asset_kind = 'power_plant' AND v.hk = r.hash_key_power_plant
   AND v.start_date <= CAST(r.reading_timestamp AS DATE)
   AND (v.end_date IS NULL OR CAST(r.reading_timestamp AS DATE) < v.end_date)),
tel_minute AS (
  SELECT *, CAST(reading_timestamp AS DATE) AS d FROM tel_sat
  QUALIFY row_number() OVER (PARTITION BY asset_kind, hk, date_trunc('minute', reading_timestamp)
                             ORDER BY reading_timestamp DESC) = 1),
tel_fact AS (
  SELECT t.*, v.kind_code, v.sk_substation, v.sk_transmission_line,
         coalesce(v.sk_state, ls.sk_state) AS sk_state,
         CAST(strftime(t.reading_timestamp, '%Y%m%d') AS INTEGER) AS sk_date,
         CAST(hour(t.reading_timestamp) * 60 + minute(t.reading_timestamp) AS INTEGER) AS sk_time_of_day
  FROM tel_minute t
  JOIN asset_versions v ON v.asset_kind = t.asset_kind AND v.hk = t.hk AND v.start_date <= t.d
                       AND (v.end_date IS NULL OR t.d < v.end_date)
  LEFT JOIN line_state ls ON t.asset_kind = 'transmission_line' AND ls.hk = t.hk AND ls.start_date <= t.d
                         AND (ls.end_date IS NULL OR t.d < ls.end_date)),
fact_energy_transmission AS (
  SELECT sk_date, sk_time_of_day, sk_transmission_line, sk_state, power_flow_mw,
         CAST(NULL AS DECIMAL(7,4)) AS line_loading_pct, losses_mw
  FROM tel_fact WHERE asset_kind = 'transmission_line'),
fact_power_system_monitoring AS (
  SELECT ((CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 1440 + sk_time_of_day) * 2
          + CASE WHEN asset_kind = 'substation' THEN 0 ELSE 1 END) * 2147483648
         + coalesce(sk_substation, sk_transmission_line) AS sk_monitoring_id,
         sk_date, sk_time_of_day, sk_substation, sk_transmission_line, sk_state, frequency_hz, voltage_kv,
         CASE WHEN asset_kind = 'substation' THEN reliability_index END AS reliability_index,
         CASE WHEN asset_kind = 'substation' THEN system_load_mw END AS system_load_mw
  FROM tel_fact),
occ_latest AS (
  SELECT * FROM occ_detail QUALIFY row_number() OVER (PARTITION BY hash_key_occurrence ORDER BY start_date DESC) = 1),
occ_rows AS (
  SELECT l.hash_key_link, l.hash_key_occurrence, o.ticket_number, l.asset_kind, l.hash_key_asset, d.*
  EXCLUDE (hash_key_occurrence), CAST(d.start_datetime AS DATE) AS dd
  FROM occ_links l JOIN occ_latest d USING (hash_key_occurrence)
  JOIN (SELECT DISTINCT ticket_number, sha256(ticket_number) AS hash_key_occurrence FROM occurrence) o
    USING (hash_key_occurrence)),
occ_fact AS (
  SELECT r.*, v.kind_code, v.sk_power_plant, v.sk_substation, v.sk_transmission_line,
         coalesce(v.sk_state, ls.sk_state) AS sk_state
  FROM occ_rows r
  JOIN asset_versions v ON v.asset_kind = r.asset_kind AND v.hk = r.hash_key_asset AND v.start_date <= r.dd
                       AND (v.end_date IS NULL OR r.dd < v.end_date)
  LEFT JOIN line_state ls ON r.asset_kind = 'transmission_line' AND ls.hk = r.hash_key_asset
                         AND ls.start_date <= r.dd AND (ls.end_date IS NULL OR r.dd < ls.end_date)),
fact_grid_occurrence AS (
  SELECT CAST(CAST(CAST('0x' || substr(f.hash_key_link, 1 + 16 * f.kind_code, 16) AS UBIGINT) AS HUGEINT)
              - CASE WHEN substr(f.hash_key_link, 1 + 16 * f.kind_code, 1) >= '8' THEN 18446744073709551616 ELSE 0 END
              AS BIGINT) AS sk_occurrence_fact,
         f.ticket_number AS occurrence_id, CAST(strftime(f.start_datetime, '%Y%m%d') AS INTEGER) AS sk_date,
         CAST(hour(f.start_datetime) * 60 + minute(f.start_datetime) AS INTEGER) AS sk_time_of_day,
         f.sk_power_plant, f.sk_substation, f.sk_transmission_line, f.sk_state, t.sk_occurrence_type,
         CASE WHEN f.resolved_flag THEN 9 ELSE 18 END AS sk_junk_flags,
         CAST(round(f.duration_minutes, 2) AS DECIMAL(10,2)) AS duration_minutes, f.affected_load_mw,
         f.customers_affected
  FROM occ_fact f JOIN dim_occurrence_type t USING (hash_key_occurrence_type)),
wo_latest AS (
  SELECT * FROM wo_detail QUALIFY row_number() OVER (PARTITION BY hash_key_work_order ORDER BY start_date DESC) = 1),
wo_rows AS (
  SELECT l.hash_key_link, l.hash_key_work_order, o.order_number, l.asset_kind, l.hash_key_asset, d.* EXCLUDE (hash_key_work_order)
  FROM wo_links l JOIN wo_latest d USING (hash_key_work_order)
  JOIN (SELECT DISTINCT order_number, sha256(order_number) AS hash_key_work_order FROM work_order) o
    USING (hash_key_work_order)
  WHERE d.scheduled_date IS NOT NULL),
wo_fact AS (
  SELECT r.*, v.kind_code, v.sk_power_plant, v.sk_substation, v.sk_transmission_line,
         coalesce(v.sk_state, ls.sk_state) AS sk_state
  FROM wo_rows r
  JOIN asset_versions v ON v.asset_kind = r.asset_kind AND v.hk = r.hash_key_asset
                       AND v.start_date <= r.scheduled_date AND (v.end_date IS NULL OR r.scheduled_date < v.end_date)
  LEFT JOIN line_state ls ON r.asset_kind = 'transmission_line' AND ls.hk = r.hash_key_asset
                         AND ls.start_date <= r.scheduled_date
                         AND (ls.end_date IS NULL OR r.scheduled_date < ls.end_date)),
fact_maintenance AS (
  SELECT CAST(CAST(CAST('0x' || substr(f.hash_key_link, 1 + 16 * f.kind_code, 16) AS UBIGINT) AS HUGEINT)
              - CASE WHEN substr(f.hash_key_link, 1 + 16 * f.kind_code, 1) >= '8' THEN 18446744073709551616 ELSE 0 END
              AS BIGINT) AS sk_maintenance_fact,
         f.order_number AS work_order_number, CAST(strftime(f.scheduled_date, '%Y%m%d') AS INTEGER) AS sk_date,
         f.sk_power_plant, f.sk_substation, f.sk_transmission_line, f.sk_state, t.sk_maintenance_type,
         CASE WHEN f.overdue_flag THEN 21 ELSE 24 END AS sk_junk_flags, f.planned_duration_hours,
         f.actual_duration_hours, f.cost, f.asset_availability_pct
  FROM wo_fact f JOIN dim_maintenance_type t USING (hash_key_maintenance_type)),
fact_asset_status AS (
  SELECT (CAST(date_diff('day', DATE '1970-01-01', s.snapshot_date) AS BIGINT) * 3 + v.kind_code) * 2147483648
         + coalesce(v.sk_power_plant, v.sk_substation, v.sk_transmission_line) AS sk_asset_status_id,
         CAST(strftime(s.snapshot_date, '%Y%m%d') AS INTEGER) AS sk_date,
         v.sk_power_plant, v.sk_substation, v.sk_transmission_line, coalesce(v.sk_state, ls.sk_state) AS sk_state,
         CASE WHEN s.in_operation_flag THEN 25 ELSE 26 END AS sk_junk_flags, s.availability_pct,
         CASE WHEN s.asset_kind = 'power_plant' AND v.commissioning_date IS NOT NULL THEN
           CAST(CAST(sign(date_diff('day', v.commissioning_date, s.snapshot_date))
                     * ((abs(date_diff('day', v.commissioning_date, s.snapshot_date)) * 2000000 + 3652425)
                        // 7304850) AS DECIMAL(18,0)) / 100 AS DECIMAL(6,2)) END AS asset_age_years
  FROM snapshots s
  JOIN asset_versions v ON v.asset_kind = s.asset_kind AND v.hk = s.hash_key_asset
                       AND v.start_date <= s.snapshot_date AND (v.end_date IS NULL OR s.snapshot_date < v.end_date)
  LEFT JOIN line_state ls ON s.asset_kind = 'transmission_line' AND ls.hk = s.hash_key_asset
                         AND ls.start_date <= s.snapshot_date AND (ls.end_date IS NULL OR s.snapshot_date < ls.end_date))
