-- needs: pp_attr
SELECT hash_key_power_plant, start_date, end_date, installed_capacity_mw, operator_name, plant_name, hash_diff
FROM pp_attr
