-- needs: facts
SELECT sk_date, stddev_samp(CAST(frequency_hz AS DOUBLE)) AS freq_stddev, min(frequency_hz) AS freq_min,
       max(frequency_hz) AS freq_max, CAST(max(frequency_hz) - min(frequency_hz) AS DECIMAL(7,2)) AS freq_range,
       avg(CAST(reliability_index AS DOUBLE)) AS avg_reliability, count(*) AS n_readings
FROM fact_power_system_monitoring GROUP BY sk_date
