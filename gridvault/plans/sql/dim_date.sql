-- needs: readings snapshots occ_detail wo_detail
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_date, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) || ' ' || year(d) AS quarter_name,
       CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofyear(d) AS INTEGER) AS day_of_year, strftime(d, '%A') AS day_of_week,
       isodow(d) >= 6 AS is_weekend, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester, false AS holiday_flag,
       day(d) = 1 AS month_start_flag, d = last_day(d) AS month_end_flag
FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d
      FROM (SELECT least(DATE '2000-01-01', min(x)) AS lo, greatest(DATE '2050-12-31', max(x)) AS hi
            FROM (SELECT CAST(reading_timestamp AS DATE) AS x FROM gen_sat
                  UNION ALL SELECT CAST(reading_timestamp AS DATE) FROM tel_sat
                  UNION ALL SELECT snapshot_date FROM snapshots
                  UNION ALL SELECT CAST(start_datetime AS DATE) FROM occ_detail
                  UNION ALL SELECT scheduled_date FROM wo_detail)))
