-- needs: facts
SELECT asset_kind, CAST(rnk AS INTEGER) AS rank, hash_key_asset, avg_availability_pct, n_days FROM (
  SELECT v.asset_kind, v.hk AS hash_key_asset, avg(CAST(f.availability_pct AS DOUBLE)) AS avg_availability_pct,
         count(f.availability_pct) AS n_days,
         row_number() OVER (PARTITION BY v.asset_kind ORDER BY avg(CAST(f.availability_pct AS DOUBLE)), v.hk) AS rnk
  FROM fact_asset_status f JOIN asset_versions v
    ON (v.asset_kind = 'power_plant' AND v.sk_power_plant = f.sk_power_plant)
    OR (v.asset_kind = 'substation' AND v.sk_substation = f.sk_substation)
    OR (v.asset_kind = 'transmission_line' AND v.sk_transmission_line = f.sk_transmission_line)
  GROUP BY 1, 2 HAVING count(f.availability_pct) > 0)
WHERE rnk <= 10
