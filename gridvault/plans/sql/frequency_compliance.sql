-- needs: facts
SELECT sk_date, count(*) AS n_readings, count(*) FILTER (WHERE frequency_hz BETWEEN 59.9 AND 60.1) AS n_inside,
       100.0 * count(*) FILTER (WHERE frequency_hz BETWEEN 59.9 AND 60.1) / count(*) AS compliance_pct
FROM fact_power_system_monitoring WHERE frequency_hz IS NOT NULL GROUP BY sk_date
