line_status_rows AS (
  SELECT DISTINCT sha256(line_code) AS hk, line_code AS code, extracted_at, last_updated,
         CAST(last_updated AS DATE) AS eff, status,
         sha256(coalesce(CAST(status AS VARCHAR), '∅')) AS hd
  FROM transmission_line),
line_status_seq AS (
  SELECT *, row_number() OVER (PARTITION BY hk ORDER BY extracted_at) AS i FROM (
    SELECT * FROM line_status_rows
    QUALIFY row_number() OVER (PARTITION BY hk, extracted_at ORDER BY last_updated DESC, hd DESC) = 1)),
line_status_fold AS (
  SELECT hk, i, eff AS open_start, hd AS open_hash, 'insert' AS action, CAST(NULL AS DATE) AS prior_start
  FROM line_status_seq WHERE i = 1
  UNION ALL
  SELECT s.hk, s.i,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_start ELSE s.eff END,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_hash ELSE s.hd END,
         CASE WHEN s.hd = f.open_hash THEN 'noop' WHEN s.eff > f.open_start THEN 'insert'
              WHEN s.eff = f.open_start THEN 'overwrite' ELSE 'reject' END,
         f.open_start
  FROM line_status_fold f JOIN line_status_seq s ON s.hk = f.hk AND s.i = f.i + 1),
line_status_last AS (
  SELECT s.*, f.open_start AS start_date FROM line_status_fold f JOIN line_status_seq s ON s.hk = f.hk AND s.i = f.i
  WHERE f.action IN ('insert', 'overwrite')
  QUALIFY row_number() OVER (PARTITION BY s.hk, f.open_start ORDER BY s.i DESC) = 1),
line_status AS (
  SELECT hk AS hash_key_transmission_line, start_date,
         lead(start_date) OVER (PARTITION BY hk ORDER BY start_date) AS end_date,
         status, hd AS hash_diff,
         extracted_at AS load_date, 'GRID_OLTP' AS record_source
  FROM line_status_last),
line_status_rejects AS (
  SELECT 'sat_line_status' AS satellite, s.code AS business_key, s.extracted_at, s.eff AS effective_date,
         f.prior_start AS open_start_date
  FROM line_status_fold f JOIN line_status_seq s ON s.hk = f.hk AND s.i = f.i WHERE f.action = 'reject')
