SELECT table_name, key_text, extracted_at, count(*) AS n_rows, count(DISTINCT row_text) AS n_distinct_rows
FROM (
  SELECT 'generation_reading' AS table_name,
         coalesce(CAST(plant_id AS VARCHAR), '∅') || '|' || coalesce(CAST(reading_timestamp AS VARCHAR), '∅') AS key_text,
         CAST(NULL AS TIMESTAMP) AS extracted_at, CAST(t AS VARCHAR) AS row_text
  FROM generation_reading t
  UNION ALL
  SELECT 'measurement', coalesce(asset_type, '∅') || '|' || coalesce(CAST(asset_id AS VARCHAR), '∅') || '|'
         || coalesce(CAST(reading_timestamp AS VARCHAR), '∅'), NULL, CAST(t AS VARCHAR)
  FROM measurement t
  UNION ALL
  SELECT 'asset_status', coalesce(CAST(snapshot_date AS VARCHAR), '∅') || '|' || coalesce(asset_type, '∅') || '|'
         || coalesce(CAST(asset_id AS VARCHAR), '∅'), NULL, CAST(t AS VARCHAR)
  FROM asset_status t
  UNION ALL SELECT 'plant', coalesce(CAST(plant_id AS VARCHAR), '∅'), extracted_at, CAST(t AS VARCHAR) FROM plant t
  UNION ALL SELECT 'plant', coalesce(plant_code, '∅'), extracted_at, CAST(t AS VARCHAR) FROM plant t
  UNION ALL SELECT 'substation', coalesce(CAST(substation_id AS VARCHAR), '∅'), extracted_at, CAST(t AS VARCHAR) FROM substation t
  UNION ALL SELECT 'substation', coalesce(substation_code, '∅'), extracted_at, CAST(t AS VARCHAR) FROM substation t
  UNION ALL SELECT 'transmission_line', coalesce(CAST(line_id AS VARCHAR), '∅'), extracted_at, CAST(t AS VARCHAR) FROM transmission_line t
  UNION ALL SELECT 'transmission_line', coalesce(line_code, '∅'), extracted_at, CAST(t AS VARCHAR) FROM transmission_line t
  UNION ALL SELECT 'occurrence', coalesce(CAST(occurrence_id AS VARCHAR), '∅'), extracted_at, CAST(t AS VARCHAR) FROM occurrence t
  UNION ALL SELECT 'occurrence', coalesce(ticket_number, '∅'), extracted_at, CAST(t AS VARCHAR) FROM occurrence t
  UNION ALL SELECT 'work_order', coalesce(CAST(work_order_id AS VARCHAR), '∅'), extracted_at, CAST(t AS VARCHAR) FROM work_order t
  UNION ALL SELECT 'work_order', coalesce(order_number, '∅'), extracted_at, CAST(t AS VARCHAR) FROM work_order t)
GROUP BY ALL HAVING count(*) > 1
