-- needs: asset_codes
SELECT hk AS hash_key_power_plant, day AS reading_date, published_at,
       CAST(row_number() OVER (PARTITION BY hk, day ORDER BY published_at) - 1 AS INTEGER) AS revision,
       energy AS energy_mwh, energy - lag(energy) OVER (PARTITION BY hk, day ORDER BY published_at) AS change_mwh
FROM (
  SELECT *, lag(energy) OVER (PARTITION BY hk, day ORDER BY published_at) AS before
  FROM (
    -- every publication, computed anew from the readings that had arrived
    SELECT hk, day, published_at, CAST(coalesce(sum(mw), 0) AS DECIMAL(24,3)) / 2 AS energy
    FROM (SELECT c.hk, CAST(r.reading_timestamp AS DATE) AS day, p.published_at, arg_max(coalesce(r.generation_output_mw, 0), (r.received_at, r.reading_id)) AS mw
          FROM generation_reading r JOIN asset_codes c ON c.asset_type = 'plant' AND c.asset_id = r.plant_id
          JOIN (SELECT unnest(generate_series(CAST(min(CAST(reading_timestamp AS DATE)) AS TIMESTAMP) + INTERVAL 6 HOUR,
                                              CAST(greatest(max(reading_timestamp), max(received_at)) AS TIMESTAMP) + INTERVAL 2 DAY, INTERVAL 1 DAY)) AS published_at
                FROM generation_reading) p
            ON r.received_at < p.published_at AND CAST(r.reading_timestamp AS DATE) < CAST(p.published_at AS DATE)
          GROUP BY c.hk, r.reading_timestamp, p.published_at)
    GROUP BY hk, day, published_at))
WHERE before IS NULL OR before <> energy
