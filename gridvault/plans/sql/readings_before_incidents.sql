-- needs: readings event_links occ_detail
SELECT t.hash_key_occurrence, t.asset_kind, t.hash_key_asset, t.start_datetime, r.reading_timestamp, r.value_mw, r.frequency_hz,
       r.voltage_kv
FROM (
  SELECT l.hash_key_occurrence, l.asset_kind, l.hash_key_asset, d.start_datetime
  FROM occ_links l JOIN (SELECT * FROM occ_detail QUALIFY row_number() OVER (PARTITION BY hash_key_occurrence
                                                                             ORDER BY start_date DESC) = 1) d
    USING (hash_key_occurrence)) t
ASOF LEFT JOIN (
  SELECT 'power_plant' AS asset_kind, hash_key_power_plant AS hk, reading_timestamp, generation_output_mw AS value_mw,
         CAST(NULL AS DECIMAL(6,2)) AS frequency_hz, CAST(NULL AS DECIMAL(6,1)) AS voltage_kv
  FROM gen_sat
  UNION ALL
  SELECT asset_kind, hk, reading_timestamp, CASE asset_kind WHEN 'substation' THEN system_load_mw ELSE power_flow_mw END,
         frequency_hz, voltage_kv
  FROM tel_sat) r
  ON r.asset_kind = t.asset_kind AND r.hk = t.hash_key_asset AND r.reading_timestamp < t.start_datetime
