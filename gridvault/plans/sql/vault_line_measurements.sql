-- needs: readings load_ts
SELECT hk AS hash_key_transmission_line, reading_timestamp, power_flow_mw, losses_mw, frequency_hz, voltage_kv,
       (SELECT ts FROM load_ts) AS load_date, 'GRID_OLTP' AS record_source
FROM tel_sat WHERE asset_kind = 'transmission_line'
