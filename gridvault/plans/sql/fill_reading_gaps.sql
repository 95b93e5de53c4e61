-- needs: readings
SELECT hash_key_power_plant, t AS reading_timestamp,
       CAST(CAST(sign(o_num) * ((2 * abs(o_num) + den) // (2 * den)) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2))
         AS generation_output_mw,
       CAST(CAST(sign(a_num) * ((2 * abs(a_num) + den) // (2 * den)) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2))
         AS available_capacity_mw,
       true AS filled
FROM (SELECT hash_key_power_plant, t, den,
             CAST(o1 * 100 AS HUGEINT) * den + (CAST(o2 * 100 AS HUGEINT) - CAST(o1 * 100 AS HUGEINT)) * num AS o_num,
             CAST(a1 * 100 AS HUGEINT) * den + (CAST(a2 * 100 AS HUGEINT) - CAST(a1 * 100 AS HUGEINT)) * num AS a_num
      FROM (SELECT *, CAST(epoch_us(t) - epoch_us(t1) AS HUGEINT) AS num, CAST(epoch_us(t2) - epoch_us(t1) AS HUGEINT) AS den
            FROM (SELECT *, unnest(generate_series(t1 + INTERVAL 30 MINUTE, t2 - INTERVAL 1 MICROSECOND,
                                                   INTERVAL 30 MINUTE)) AS t
                  FROM (SELECT hash_key_power_plant, reading_timestamp AS t1, generation_output_mw AS o1,
                               available_capacity_mw AS a1, lead(reading_timestamp) OVER w AS t2,
                               lead(generation_output_mw) OVER w AS o2, lead(available_capacity_mw) OVER w AS a2
                        FROM gen_sat WINDOW w AS (PARTITION BY hash_key_power_plant ORDER BY reading_timestamp)) pairs
                  WHERE t2 - t1 > INTERVAL 30 MINUTE) steps) fractions) scaled
