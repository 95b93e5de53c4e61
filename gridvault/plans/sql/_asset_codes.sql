asset_codes AS (
  SELECT DISTINCT 'plant' AS asset_type, plant_id AS asset_id, 'power_plant' AS asset_kind, plant_code AS code,
         sha256(plant_code) AS hk FROM plant
  UNION
  SELECT DISTINCT 'substation', substation_id, 'substation', substation_code, sha256(substation_code) FROM substation
  UNION
  SELECT DISTINCT 'transmission_line', line_id, 'transmission_line', line_code, sha256(line_code) FROM transmission_line
)
