-- needs: facts
outages AS (
  SELECT DISTINCT f.occurrence_id, s.state_code, o.start_datetime AS starts, o.end_datetime AS ends
  FROM fact_grid_occurrence f JOIN dim_occurrence_type t USING (sk_occurrence_type)
  JOIN (SELECT * FROM occ_detail QUALIFY row_number() OVER (PARTITION BY hash_key_occurrence ORDER BY start_date DESC) = 1) o
    ON o.hash_key_occurrence = sha256(f.occurrence_id)
  LEFT JOIN dim_state s USING (sk_state)
  WHERE t.occurrence_category = 'Outage' AND (o.end_datetime IS NULL OR o.start_datetime < o.end_datetime)),
open_at AS (
  SELECT b.state_code, b.m, count(o.occurrence_id) AS n
  FROM (SELECT state_code, starts AS m FROM outages UNION SELECT state_code, ends FROM outages WHERE ends IS NOT NULL) b
  LEFT JOIN outages o ON o.state_code IS NOT DISTINCT FROM b.state_code AND o.starts <= b.m AND (o.ends IS NULL OR b.m < o.ends)
  GROUP BY b.state_code, b.m)
