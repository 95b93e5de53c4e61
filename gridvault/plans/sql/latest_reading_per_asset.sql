-- needs: readings pp_status sub_status line_status
SELECT r.asset_kind, r.hash_key_asset, r.reading_timestamp, r.value_mw, r.frequency_hz, s.status
FROM (SELECT * FROM (
        SELECT 'power_plant' AS asset_kind, hash_key_power_plant AS hash_key_asset, reading_timestamp,
               generation_output_mw AS value_mw, CAST(NULL AS DECIMAL(6,2)) AS frequency_hz FROM gen_sat
        UNION ALL
        SELECT asset_kind, hk, reading_timestamp,
               CASE WHEN asset_kind = 'substation' THEN system_load_mw ELSE power_flow_mw END, frequency_hz
        FROM tel_sat)
      QUALIFY row_number() OVER (PARTITION BY asset_kind, hash_key_asset ORDER BY reading_timestamp DESC) = 1) r
LEFT JOIN (SELECT 'power_plant' AS asset_kind, hash_key_power_plant AS hk, status FROM pp_status WHERE end_date IS NULL
           UNION ALL SELECT 'substation', hash_key_substation, status FROM sub_status WHERE end_date IS NULL
           UNION ALL SELECT 'transmission_line', hash_key_transmission_line, status FROM line_status
           WHERE end_date IS NULL) s
  ON s.asset_kind = r.asset_kind AND s.hk = r.hash_key_asset
