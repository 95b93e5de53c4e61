-- needs: load_ts
SELECT 'occurrence' AS type_kind, sha256(type_code) AS hash_key, category, subtype, severity_level AS level,
       sha256(coalesce(category, '∅') || '|' || coalesce(subtype, '∅') || '|' || coalesce(severity_level, '∅')) AS hash_diff,
       (SELECT ts FROM load_ts) AS load_date, 'GRID_OLTP' AS record_source
FROM occurrence_type
UNION ALL
SELECT 'maintenance', sha256(type_code), category, subtype, priority_level,
       sha256(coalesce(category, '∅') || '|' || coalesce(subtype, '∅') || '|' || coalesce(priority_level, '∅')),
       (SELECT ts FROM load_ts), 'GRID_OLTP'
FROM maintenance_type
