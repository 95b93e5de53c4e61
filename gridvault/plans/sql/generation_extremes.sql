-- needs: facts
SELECT extreme, CAST(rnk AS INTEGER) AS rank, hash_key_power_plant, energy_mwh FROM (
  SELECT 'top' AS extreme, row_number() OVER (ORDER BY energy_mwh DESC, hash_key_power_plant) AS rnk, *
  FROM (SELECT hash_key_power_plant, CAST(sum(generation_output_mw) AS DOUBLE) / 2 AS energy_mwh
        FROM fact_energy_generation GROUP BY 1 HAVING count(generation_output_mw) > 0)
  UNION ALL
  SELECT 'bottom', row_number() OVER (ORDER BY energy_mwh ASC, hash_key_power_plant), *
  FROM (SELECT hash_key_power_plant, CAST(sum(generation_output_mw) AS DOUBLE) / 2 AS energy_mwh
        FROM fact_energy_generation GROUP BY 1 HAVING count(generation_output_mw) > 0))
WHERE rnk <= 5
