-- needs: event_links state_links line_links
SELECT l.hash_key_occurrence, l.asset_kind, l.hash_key_asset,
       CASE WHEN l.asset_kind = 'transmission_line' THEN lss.hash_key_state ELSE ls.hash_key_state END AS hash_key_state
FROM occ_links l
LEFT JOIN latest_state ls ON ls.hash_key_asset = l.hash_key_asset
LEFT JOIN latest_endpoint e ON e.hash_key_transmission_line = l.hash_key_asset AND e.role_code = 'ORIGIN'
LEFT JOIN latest_state lss ON lss.hash_key_asset = e.hash_key_substation
