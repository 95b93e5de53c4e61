-- needs: readings
SELECT hk AS hash_key_substation, direction, min(ts) AS first_reading, min(ts) FILTER (WHERE s > 20) AS alarm_reading,
       max(ts) AS last_reading, CAST(max(s) / 100.0 AS DECIMAL(12,2)) AS peak_sum_hz
FROM (
  SELECT *, count(*) FILTER (WHERE s = 0) OVER (PARTITION BY hk, direction ORDER BY ts) AS run
  FROM (
    SELECT hk, direction, unnest(times) AS ts,
           unnest(list_reduce(list_prepend([0], [[x] FOR x IN steps]),
                              lambda a, b: list_append(a, greatest(0, a[-1] + b[1])))[2:]) AS s
    FROM (
      SELECT hk, direction, list(ts ORDER BY ts) AS times, list(least(off, 10) - 2 ORDER BY ts) AS steps
      FROM (SELECT hk, d.direction, reading_timestamp AS ts, d.sign * (CAST(frequency_hz * 100 AS BIGINT) - 6000) AS off
            FROM tel_sat, (VALUES ('high', 1), ('low', -1)) d(direction, sign)
            WHERE asset_kind = 'substation' AND frequency_hz BETWEEN 45 AND 65)
      GROUP BY hk, direction)))
WHERE s > 0 GROUP BY hk, direction, run HAVING max(s) > 20
