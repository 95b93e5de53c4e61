-- needs: occ_detail, event_links, line_links
started AS (
  SELECT hash_key_occurrence AS t, start_datetime AS s FROM occ_detail
  QUALIFY row_number() OVER (PARTITION BY hash_key_occurrence ORDER BY start_date DESC) = 1),
beside AS (
  SELECT hash_key_asset AS x, hash_key_asset AS y FROM occ_links
  UNION SELECT hash_key_transmission_line, hash_key_substation FROM latest_endpoint
  UNION SELECT hash_key_substation, hash_key_transmission_line FROM latest_endpoint),
related AS (
  SELECT DISTINCT a.t, b.t AS u
  FROM started a JOIN occ_links la ON la.hash_key_occurrence = a.t JOIN beside ON beside.x = la.hash_key_asset
  JOIN occ_links lb ON lb.hash_key_asset = beside.y JOIN started b ON b.t = lb.hash_key_occurrence
  WHERE abs(epoch_us(a.s) - epoch_us(b.s)) <= 3600000000),
reach(t, u) AS (SELECT t, t FROM started UNION SELECT reach.t, related.u FROM reach JOIN related ON related.t = reach.u)
