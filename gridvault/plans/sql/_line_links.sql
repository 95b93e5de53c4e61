line_links AS (
  SELECT sha256(hl || hs || role_code) AS hash_key_link, hl AS hash_key_transmission_line,
         hs AS hash_key_substation, role_code, min(extracted_at) AS load_date, 'GRID_OLTP' AS record_source
  FROM (
    SELECT sha256(l.line_code) AS hl, sha256(s.substation_code) AS hs, e.role_code, l.extracted_at
    FROM transmission_line l
    CROSS JOIN (VALUES ('ORIGIN'), ('DESTINATION')) e(role_code)
    JOIN (SELECT DISTINCT substation_id, substation_code FROM substation) s
      ON s.substation_id = CASE e.role_code WHEN 'ORIGIN' THEN l.origin_substation_id
                                            ELSE l.destination_substation_id END)
  GROUP BY ALL),
latest_endpoint AS (
  SELECT hash_key_transmission_line, role_code, hash_key_substation FROM line_links
  QUALIFY row_number() OVER (PARTITION BY hash_key_transmission_line, role_code
                             ORDER BY load_date DESC, hash_key_link DESC) = 1)
