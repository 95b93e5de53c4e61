SELECT asset_id, window_start, count(*) AS n_readings, avg(CAST(frequency_hz AS DOUBLE)) AS avg_frequency_hz,
       min(frequency_hz) AS min_frequency_hz, max(frequency_hz) AS max_frequency_hz
FROM (SELECT asset_id, reading_timestamp, frequency_hz, time_bucket(INTERVAL 15 MINUTE, reading_timestamp) AS window_start
      FROM measurement
      WHERE asset_type = 'substation' AND frequency_hz IS NOT NULL
        AND received_at <= time_bucket(INTERVAL 15 MINUTE, reading_timestamp) + INTERVAL 75 MINUTE
      QUALIFY row_number() OVER (PARTITION BY asset_id, reading_timestamp
                                 ORDER BY received_at DESC, measurement_id DESC) = 1)
GROUP BY ALL
