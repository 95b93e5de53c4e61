-- needs: load_ts
SELECT sha256(state_code) AS hash_key_state, state_name, control_area,
       sha256(coalesce(state_name, '∅') || '|' || coalesce(control_area, '∅')) AS hash_diff,
       (SELECT ts FROM load_ts) AS load_date, 'GRID_OLTP' AS record_source
FROM grid_state
