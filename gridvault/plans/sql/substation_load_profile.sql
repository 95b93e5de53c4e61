-- needs: facts
SELECT CASE WHEN h <= 5 THEN 'Dawn' WHEN h <= 11 THEN 'Morning' WHEN h <= 17 THEN 'Afternoon' ELSE 'Night' END
         AS period_of_day,
       CASE WHEN h BETWEEN 6 AND 13 THEN 'Day Shift' WHEN h BETWEEN 14 AND 21 THEN 'Evening' ELSE 'Night' END AS shift,
       avg(CAST(system_load_mw AS DOUBLE)) AS avg_load_mw, max(system_load_mw) AS peak_load_mw,
       avg(CAST(reliability_index AS DOUBLE)) AS avg_reliability, count(*) AS n_readings
FROM (SELECT *, sk_time_of_day // 60 AS h FROM fact_power_system_monitoring WHERE sk_substation IS NOT NULL)
GROUP BY ALL
