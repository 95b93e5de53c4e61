-- needs: readings snapshots occ_detail wo_detail
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_date, d AS full_date,
       (month(d) = 1 AND day(d) = 1) OR (month(d) = 12 AND day(d) = 25) AS holiday_flag
FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d
      FROM (SELECT least(DATE '2000-01-01', min(x)) AS lo, greatest(DATE '2050-12-31', max(x)) AS hi
            FROM (SELECT CAST(reading_timestamp AS DATE) AS x FROM gen_sat
                  UNION ALL SELECT CAST(reading_timestamp AS DATE) FROM tel_sat
                  UNION ALL SELECT snapshot_date FROM snapshots
                  UNION ALL SELECT CAST(start_datetime AS DATE) FROM occ_detail
                  UNION ALL SELECT scheduled_date FROM wo_detail)))
