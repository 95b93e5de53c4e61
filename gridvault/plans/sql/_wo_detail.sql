wo_detail_rows AS (
  SELECT DISTINCT sha256(order_number) AS hk, order_number AS code, extracted_at, last_updated,
         CAST(last_updated AS DATE) AS eff, sha256(t.type_code) AS hash_key_maintenance_type, scheduled_date, planned_duration_hours, actual_duration_hours, cost, overdue_flag, asset_availability_pct,
         sha256(coalesce(CAST(t.type_code AS VARCHAR), '∅') || '|' || coalesce(CAST(scheduled_date AS VARCHAR), '∅') || '|' || coalesce(CAST(planned_duration_hours AS VARCHAR), '∅') || '|' || coalesce(CAST(actual_duration_hours AS VARCHAR), '∅') || '|' || coalesce(CAST(cost AS VARCHAR), '∅') || '|' || coalesce(CAST(overdue_flag AS VARCHAR), '∅') || '|' || coalesce(CAST(asset_availability_pct AS VARCHAR), '∅')) AS hd
  FROM work_order w JOIN maintenance_type t USING (maintenance_type_id)),
wo_detail_seq AS (
  SELECT *, row_number() OVER (PARTITION BY hk ORDER BY extracted_at) AS i FROM (
    SELECT * FROM wo_detail_rows
    QUALIFY row_number() OVER (PARTITION BY hk, extracted_at ORDER BY last_updated DESC, hd DESC) = 1)),
wo_detail_fold AS (
  SELECT hk, i, eff AS open_start, hd AS open_hash, 'insert' AS action, CAST(NULL AS DATE) AS prior_start
  FROM wo_detail_seq WHERE i = 1
  UNION ALL
  SELECT s.hk, s.i,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_start ELSE s.eff END,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_hash ELSE s.hd END,
         CASE WHEN s.hd = f.open_hash THEN 'noop' WHEN s.eff > f.open_start THEN 'insert'
              WHEN s.eff = f.open_start THEN 'overwrite' ELSE 'reject' END,
         f.open_start
  FROM wo_detail_fold f JOIN wo_detail_seq s ON s.hk = f.hk AND s.i = f.i + 1),
wo_detail_last AS (
  SELECT s.*, f.open_start AS start_date FROM wo_detail_fold f JOIN wo_detail_seq s ON s.hk = f.hk AND s.i = f.i
  WHERE f.action IN ('insert', 'overwrite')
  QUALIFY row_number() OVER (PARTITION BY s.hk, f.open_start ORDER BY s.i DESC) = 1),
wo_detail AS (
  SELECT hk AS hash_key_work_order, start_date,
         lead(start_date) OVER (PARTITION BY hk ORDER BY start_date) AS end_date,
         hash_key_maintenance_type, scheduled_date, planned_duration_hours, actual_duration_hours, cost, overdue_flag, asset_availability_pct, hd AS hash_diff,
         extracted_at AS load_date, 'GRID_OLTP' AS record_source
  FROM wo_detail_last),
wo_detail_rejects AS (
  SELECT 'sat_work_order_detail' AS satellite, s.code AS business_key, s.extracted_at, s.eff AS effective_date,
         f.prior_start AS open_start_date
  FROM wo_detail_fold f JOIN wo_detail_seq s ON s.hk = f.hk AND s.i = f.i WHERE f.action = 'reject')
