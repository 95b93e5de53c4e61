-- needs: readings
SELECT asset_kind, hash_key_asset, minute, count(*) AS n_readings, max(reading_timestamp) AS kept_timestamp
FROM (SELECT 'power_plant' AS asset_kind, hash_key_power_plant AS hash_key_asset, reading_timestamp,
             date_trunc('minute', reading_timestamp) AS minute FROM gen_sat
      UNION ALL
      SELECT asset_kind, hk, reading_timestamp, date_trunc('minute', reading_timestamp) FROM tel_sat)
GROUP BY ALL HAVING count(*) > 1
