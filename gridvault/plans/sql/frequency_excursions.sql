-- needs: readings
SELECT hk AS hash_key_substation, min(reading_timestamp) AS first_reading, max(reading_timestamp) AS last_reading,
       count(*) AS n_readings, CAST(max(abs(frequency_hz - 60)) AS DECIMAL(6,2)) AS max_deviation_hz
FROM (SELECT *, row_number() OVER (PARTITION BY hk ORDER BY reading_timestamp)
                - row_number() OVER (PARTITION BY hk, is_out ORDER BY reading_timestamp) AS grp
      FROM (SELECT hk, reading_timestamp, frequency_hz,
                   coalesce(frequency_hz < 59.9 OR frequency_hz > 60.1, false) AS is_out
            FROM tel_sat WHERE asset_kind = 'substation'))
WHERE is_out
GROUP BY hk, grp
