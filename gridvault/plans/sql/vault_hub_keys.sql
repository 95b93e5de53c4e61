-- needs: load_ts
SELECT hub, business_key, sha256(business_key) AS hash_key, min(load_date) AS load_date, 'GRID_OLTP' AS record_source
FROM (
  SELECT 'state' AS hub, state_code AS business_key, (SELECT ts FROM load_ts) AS load_date FROM grid_state
  UNION ALL SELECT 'occurrence_type', type_code, (SELECT ts FROM load_ts) FROM occurrence_type
  UNION ALL SELECT 'maintenance_type', type_code, (SELECT ts FROM load_ts) FROM maintenance_type
  UNION ALL SELECT 'power_plant', plant_code, extracted_at FROM plant
  UNION ALL SELECT 'substation', substation_code, extracted_at FROM substation
  UNION ALL SELECT 'transmission_line', line_code, extracted_at FROM transmission_line
  UNION ALL SELECT 'occurrence', ticket_number, extracted_at FROM occurrence
  UNION ALL SELECT 'work_order', order_number, extracted_at FROM work_order
) keys
WHERE business_key IS NOT NULL
GROUP BY hub, business_key
