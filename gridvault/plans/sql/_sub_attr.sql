sub_attr_rows AS (
  SELECT DISTINCT sha256(substation_code) AS hk, substation_code AS code, extracted_at, last_updated,
         CAST(last_updated AS DATE) AS eff, substation_name, voltage_level_kv, substation_type,
         sha256(coalesce(CAST(substation_name AS VARCHAR), '∅') || '|' || coalesce(CAST(voltage_level_kv AS VARCHAR), '∅') || '|' || coalesce(CAST(substation_type AS VARCHAR), '∅')) AS hd
  FROM substation),
sub_attr_seq AS (
  SELECT *, row_number() OVER (PARTITION BY hk ORDER BY extracted_at) AS i FROM (
    SELECT * FROM sub_attr_rows
    QUALIFY row_number() OVER (PARTITION BY hk, extracted_at ORDER BY last_updated DESC, hd DESC) = 1)),
sub_attr_fold AS (
  SELECT hk, i, eff AS open_start, hd AS open_hash, 'insert' AS action, CAST(NULL AS DATE) AS prior_start
  FROM sub_attr_seq WHERE i = 1
  UNION ALL
  SELECT s.hk, s.i,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_start ELSE s.eff END,
         CASE WHEN s.hd = f.open_hash OR s.eff < f.open_start THEN f.open_hash ELSE s.hd END,
         CASE WHEN s.hd = f.open_hash THEN 'noop' WHEN s.eff > f.open_start THEN 'insert'
              WHEN s.eff = f.open_start THEN 'overwrite' ELSE 'reject' END,
         f.open_start
  FROM sub_attr_fold f JOIN sub_attr_seq s ON s.hk = f.hk AND s.i = f.i + 1),
sub_attr_last AS (
  SELECT s.*, f.open_start AS start_date FROM sub_attr_fold f JOIN sub_attr_seq s ON s.hk = f.hk AND s.i = f.i
  WHERE f.action IN ('insert', 'overwrite')
  QUALIFY row_number() OVER (PARTITION BY s.hk, f.open_start ORDER BY s.i DESC) = 1),
sub_attr AS (
  SELECT hk AS hash_key_substation, start_date,
         lead(start_date) OVER (PARTITION BY hk ORDER BY start_date) AS end_date,
         substation_name, voltage_level_kv, substation_type, hd AS hash_diff,
         extracted_at AS load_date, 'GRID_OLTP' AS record_source
  FROM sub_attr_last),
sub_attr_rejects AS (
  SELECT 'sat_substation_attributes' AS satellite, s.code AS business_key, s.extracted_at, s.eff AS effective_date,
         f.prior_start AS open_start_date
  FROM sub_attr_fold f JOIN sub_attr_seq s ON s.hk = f.hk AND s.i = f.i WHERE f.action = 'reject')
