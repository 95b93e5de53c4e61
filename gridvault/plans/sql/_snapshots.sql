-- needs: asset_codes load_ts
snapshots AS (
  SELECT c.asset_kind, c.hk AS hash_key_asset, s.snapshot_date, s.availability_pct, s.in_operation_flag,
         (SELECT ts FROM load_ts) AS load_date, 'GRID_OLTP' AS record_source
  FROM asset_status s JOIN asset_codes c ON c.asset_type = s.asset_type AND c.asset_id = s.asset_id
  QUALIFY row_number() OVER (PARTITION BY s.asset_type, s.asset_id, s.snapshot_date ORDER BY s.received_at DESC) = 1)
