-- needs: dims facts
-- Every delivered row is judged by itself, by comparing it with the others.
SELECT feed, CAST(ts AS DATE) AS reading_date, outcome, count(*) AS n_rows
FROM (
  SELECT r.feed, r.ts,
         CASE WHEN r.copy > 1 THEN 'repeated'
              WHEN c.hk IS NULL THEN 'unknown_asset'
              WHEN r.place > 1 THEN 'superseded'
              WHEN NOT EXISTS (FROM asset_versions v WHERE v.hk = c.hk AND v.asset_kind = c.asset_kind AND v.start_date <= CAST(r.ts AS DATE)
                               AND CAST(r.ts AS DATE) < coalesce(v.end_date, DATE '9999-12-31')) THEN 'no_version'
              WHEN r.ts < r.last_of_minute THEN 'same_minute'
              ELSE 'loaded' END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, asset_type, asset_id, ts ORDER BY copy > 1, received_at DESC, id DESC) AS place,
               max(ts) OVER (PARTITION BY feed, asset_type, asset_id, date_trunc('minute', ts)) AS last_of_minute
        FROM (SELECT *, row_number() OVER (PARTITION BY feed, id) AS copy
              FROM (SELECT 'generation_reading' AS feed, 'plant' AS asset_type, plant_id AS asset_id, reading_timestamp AS ts, received_at,
                           reading_id AS id FROM generation_reading
                    UNION ALL
                    SELECT 'measurement', asset_type, asset_id, reading_timestamp, received_at, measurement_id FROM measurement))) r
  LEFT JOIN asset_codes c ON c.asset_type = r.asset_type AND c.asset_id = r.asset_id
                         AND (r.feed = 'generation_reading' OR r.asset_type IN ('substation', 'transmission_line')))
GROUP BY ALL
