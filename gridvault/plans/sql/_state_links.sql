state_links AS (
  SELECT link_kind, sha256(hk_asset || hk_state) AS hash_key_link, hk_asset AS hash_key_asset,
         hk_state AS hash_key_state, min(extracted_at) AS load_date, 'GRID_OLTP' AS record_source
  FROM (
    SELECT 'power_plant_state' AS link_kind, sha256(p.plant_code) AS hk_asset, sha256(s.state_code) AS hk_state,
           p.extracted_at
    FROM plant p JOIN grid_state s USING (state_id)
    UNION ALL
    SELECT 'substation_state', sha256(b.substation_code), sha256(s.state_code), b.extracted_at
    FROM substation b JOIN grid_state s USING (state_id))
  GROUP BY ALL),
latest_state AS (
  SELECT hash_key_asset, hash_key_state FROM state_links
  QUALIFY row_number() OVER (PARTITION BY hash_key_asset ORDER BY load_date DESC, hash_key_link DESC) = 1)
