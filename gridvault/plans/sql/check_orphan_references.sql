SELECT child_table, child_column, missing_id, count(*) AS n_rows
FROM (
  SELECT 'plant' AS child_table, 'state_id' AS child_column, state_id AS missing_id FROM plant
  WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM grid_state WHERE state_id IS NOT NULL)
  UNION ALL
  SELECT 'substation', 'state_id', state_id FROM substation
  WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM grid_state WHERE state_id IS NOT NULL)
  UNION ALL
  SELECT 'transmission_line', 'origin_substation_id', origin_substation_id FROM transmission_line
  WHERE origin_substation_id IS NOT NULL
    AND origin_substation_id NOT IN (SELECT substation_id FROM substation WHERE substation_id IS NOT NULL)
  UNION ALL
  SELECT 'transmission_line', 'destination_substation_id', destination_substation_id FROM transmission_line
  WHERE destination_substation_id IS NOT NULL
    AND destination_substation_id NOT IN (SELECT substation_id FROM substation WHERE substation_id IS NOT NULL)
  UNION ALL
  SELECT 'generation_reading', 'plant_id', plant_id FROM generation_reading
  WHERE plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM plant WHERE plant_id IS NOT NULL)
  UNION ALL
  SELECT 'occurrence', 'occurrence_type_id', occurrence_type_id FROM occurrence
  WHERE occurrence_type_id IS NOT NULL
    AND occurrence_type_id NOT IN (SELECT occurrence_type_id FROM occurrence_type WHERE occurrence_type_id IS NOT NULL)
  UNION ALL
  SELECT 'work_order', 'maintenance_type_id', maintenance_type_id FROM work_order
  WHERE maintenance_type_id IS NOT NULL
    AND maintenance_type_id NOT IN (SELECT maintenance_type_id FROM maintenance_type WHERE maintenance_type_id IS NOT NULL)
  UNION ALL
  SELECT 'measurement', 'asset_id:' || coalesce(asset_type, '∅'), asset_id FROM measurement m
  WHERE asset_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT 'plant' AS t, plant_id AS i FROM plant UNION SELECT 'substation', substation_id FROM substation
                   UNION SELECT 'transmission_line', line_id FROM transmission_line) k
    WHERE k.t = m.asset_type AND k.i = m.asset_id)
  UNION ALL
  SELECT 'asset_status', 'asset_id:' || coalesce(asset_type, '∅'), asset_id FROM asset_status m
  WHERE asset_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT 'plant' AS t, plant_id AS i FROM plant UNION SELECT 'substation', substation_id FROM substation
                   UNION SELECT 'transmission_line', line_id FROM transmission_line) k
    WHERE k.t = m.asset_type AND k.i = m.asset_id)
  UNION ALL
  SELECT 'occurrence', 'assets.asset_id:' || coalesce(a.asset_type, '∅'), a.asset_id
  FROM (SELECT unnest(assets) AS a FROM occurrence) e
  WHERE a.asset_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT 'plant' AS t, plant_id AS i FROM plant UNION SELECT 'substation', substation_id FROM substation
                   UNION SELECT 'transmission_line', line_id FROM transmission_line) k
    WHERE k.t = e.a.asset_type AND k.i = e.a.asset_id)
  UNION ALL
  SELECT 'work_order', 'assets.asset_id:' || coalesce(a.asset_type, '∅'), a.asset_id
  FROM (SELECT unnest(assets) AS a FROM work_order) e
  WHERE a.asset_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT 'plant' AS t, plant_id AS i FROM plant UNION SELECT 'substation', substation_id FROM substation
                   UNION SELECT 'transmission_line', line_id FROM transmission_line) k
    WHERE k.t = e.a.asset_type AND k.i = e.a.asset_id))
GROUP BY ALL
