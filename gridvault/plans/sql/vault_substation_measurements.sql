-- needs: readings load_ts
SELECT hk AS hash_key_substation, reading_timestamp, frequency_hz, voltage_kv, system_load_mw, reliability_index,
       (SELECT ts FROM load_ts) AS load_date, 'GRID_OLTP' AS record_source
FROM tel_sat WHERE asset_kind = 'substation'
