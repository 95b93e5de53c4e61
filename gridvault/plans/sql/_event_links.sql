-- needs: asset_codes
occ_links AS (
  SELECT c.asset_kind, sha256(sha256(o.ticket_number) || c.hk) AS hash_key_link,
         sha256(o.ticket_number) AS hash_key_occurrence, c.hk AS hash_key_asset, min(o.extracted_at) AS load_date,
         'GRID_OLTP' AS record_source
  FROM (SELECT ticket_number, extracted_at, unnest(assets) AS a FROM occurrence) o
  JOIN asset_codes c ON c.asset_type = o.a.asset_type AND c.asset_id = o.a.asset_id
  GROUP BY ALL),
wo_links AS (
  SELECT c.asset_kind, sha256(sha256(w.order_number) || c.hk) AS hash_key_link,
         sha256(w.order_number) AS hash_key_work_order, c.hk AS hash_key_asset, min(w.extracted_at) AS load_date,
         'GRID_OLTP' AS record_source
  FROM (SELECT order_number, extracted_at, unnest(assets) AS a FROM work_order) w
  JOIN asset_codes c ON c.asset_type = w.a.asset_type AND c.asset_id = w.a.asset_id
  GROUP BY ALL)
