-- needs: asset_codes load_ts
gen_sat AS (
  SELECT c.hk AS hash_key_power_plant, r.reading_timestamp, r.generation_output_mw, r.available_capacity_mw,
         (SELECT ts FROM load_ts) AS load_date, 'GRID_OLTP' AS record_source
  FROM generation_reading r JOIN asset_codes c ON c.asset_type = 'plant' AND c.asset_id = r.plant_id
  QUALIFY row_number() OVER (PARTITION BY r.plant_id, r.reading_timestamp
                             ORDER BY r.received_at DESC, r.reading_id DESC) = 1),
tel_sat AS (
  SELECT c.asset_kind, c.hk, m.* EXCLUDE (asset_id)
  FROM measurement m JOIN asset_codes c ON c.asset_type = m.asset_type AND c.asset_id = m.asset_id
  WHERE m.asset_type IN ('substation', 'transmission_line')
  QUALIFY row_number() OVER (PARTITION BY m.asset_type, m.asset_id, m.reading_timestamp
                             ORDER BY m.received_at DESC, m.measurement_id DESC) = 1)
