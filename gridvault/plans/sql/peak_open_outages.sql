-- needs: open_outages
SELECT p.state_code, p.n AS peak_outages, p.m AS peak_from,
       (SELECT min(c.m) FROM open_at c
        WHERE c.state_code IS NOT DISTINCT FROM p.state_code AND c.m > p.m AND c.n < p.n) AS peak_until
FROM (SELECT * FROM open_at WHERE n > 0
      QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY n DESC, m) = 1) p
