SELECT feed, reading_date, count(*) AS n_rows, count(*) FILTER (WHERE delay_us > 3600000000) AS n_late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT 'generation_reading' AS feed, CAST(reading_timestamp AS DATE) AS reading_date,
             epoch_us(received_at) - epoch_us(reading_timestamp) AS delay_us FROM generation_reading
      UNION ALL
      SELECT 'measurement', CAST(reading_timestamp AS DATE), epoch_us(received_at) - epoch_us(reading_timestamp)
      FROM measurement)
GROUP BY ALL
