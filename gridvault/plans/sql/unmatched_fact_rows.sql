-- needs: facts
SELECT fact, asset_kind, hash_key_asset, count(*) AS n_rows, min(d) AS first_date, max(d) AS last_date
FROM (
  SELECT 'fact_energy_generation' AS fact, 'power_plant' AS asset_kind, hash_key_power_plant AS hash_key_asset,
         CAST(reading_timestamp AS DATE) AS d FROM gen_sat
  UNION ALL SELECT 'fact_energy_transmission', asset_kind, hk, d FROM tel_minute WHERE asset_kind = 'transmission_line'
  UNION ALL SELECT 'fact_power_system_monitoring', asset_kind, hk, d FROM tel_minute
  UNION ALL SELECT 'fact_grid_occurrence', asset_kind, hash_key_asset, dd FROM occ_rows
  UNION ALL SELECT 'fact_maintenance', asset_kind, hash_key_asset, scheduled_date FROM wo_rows
  UNION ALL SELECT 'fact_asset_status', asset_kind, hash_key_asset, snapshot_date FROM snapshots) r
WHERE NOT EXISTS (SELECT 1 FROM asset_versions v WHERE v.asset_kind = r.asset_kind AND v.hk = r.hash_key_asset
                  AND v.start_date <= r.d AND (v.end_date IS NULL OR r.d < v.end_date))
GROUP BY ALL
