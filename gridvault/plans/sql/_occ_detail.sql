occ_detail_rows AS (
  SELECT DISTINCT sha256(ticket_number) AS hk, ticket_number AS code, extracted_at, last_updated,
         CAST(last_updated AS DATE) AS eff, sha256(t.type_code) AS hash_key_occurrence_type, start_datetime, end_datetime, resolved_flag, affected_load_mw, customers_affected, CAST(CAST(sign(epoch_us(end_datetime) - epoch_us(start_datetime)) * ((abs(epoch_us(end_datetime) - epoch_us(start_datetime)) * 100 + 3) // 6) AS DECIMAL(20,0)) / 1000000000 AS DECIMAL(20,9)) AS duration_minutes,
         sha256(coalesce(CAST(t.type_code AS VARCHAR), '∅') || '|' || coalesce(strftime(start_datetime, '%Y-%m-%d %H:%M:%S'), '∅') || '|' || coalesce(strftime(end_datetime, '%Y-%m-%d %H:%M:%S'), '∅') || '|' || coalesce(CAST(resolved_flag AS VARCHAR), '∅') || '|' || coalesce(CAST(affected_load_mw AS VARCHAR), '∅') || '|' || coalesce(CAST(customers_affected AS VARCHAR), '∅')) AS hd
  FROM occurrence o JOIN occurrence_type t USING (occurrence_type_id)),
occ_detail_seq AS (
  SELECT *, row_number() OVER (PARTITION BY hk ORDER BY extracted_at) AS i FROM (
    SELECT * FROM occ_detail_rows
    QUALIFY row_number() OVER (PARTITION BY hk, extracted_at ORDER BY last_updated DESC, hd DESC) = 1)),
occ_detail_fold AS (
  SELECT hk, i, eff AS open_start, hd AS open_hash, 'insert' AS action, CAST(NULL AS DATE) AS prior_start
  FROM occ_detail_seq WHERE i = 1
  UNION ALL
  SELECT s.hk, s.i,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_start ELSE s.eff END,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_hash ELSE s.hd END,
         CASE WHEN s.hd = f.open_hash THEN 'noop' WHEN s.eff > f.open_start THEN 'insert'
              WHEN s.eff = f.open_start THEN 'overwrite' ELSE 'reject' END,
         f.open_start
  FROM occ_detail_fold f JOIN occ_detail_seq s ON s.hk = f.hk AND s.i = f.i + 1),
occ_detail_last AS (
  SELECT s.*, f.open_start AS start_date FROM occ_detail_fold f JOIN occ_detail_seq s ON s.hk = f.hk AND s.i = f.i
  WHERE f.action IN ('insert', 'overwrite')
  QUALIFY row_number() OVER (PARTITION BY s.hk, f.open_start ORDER BY s.i DESC) = 1),
occ_detail AS (
  SELECT hk AS hash_key_occurrence, start_date,
         lead(start_date) OVER (PARTITION BY hk ORDER BY start_date) AS end_date,
         hash_key_occurrence_type, start_datetime, end_datetime, resolved_flag, affected_load_mw, customers_affected, duration_minutes, hd AS hash_diff,
         extracted_at AS load_date, 'GRID_OLTP' AS record_source
  FROM occ_detail_last),
occ_detail_rejects AS (
  SELECT 'sat_occurrence_detail' AS satellite, s.code AS business_key, s.extracted_at, s.eff AS effective_date,
         f.prior_start AS open_start_date
  FROM occ_detail_fold f JOIN occ_detail_seq s ON s.hk = f.hk AND s.i = f.i WHERE f.action = 'reject')
