-- needs: facts
SELECT asset_kind, hash_key_asset, event_kind, event_key, event_time,
       CAST(row_number() OVER (PARTITION BY asset_kind, hash_key_asset ORDER BY event_time, event_kind, event_key)
            AS INTEGER) AS seq
FROM (SELECT l.asset_kind, l.hash_key_asset, 'occurrence' AS event_kind, l.hash_key_occurrence AS event_key,
             d.start_datetime AS event_time
      FROM occ_links l JOIN occ_latest d USING (hash_key_occurrence)
      UNION ALL
      SELECT l.asset_kind, l.hash_key_asset, 'work_order', l.hash_key_work_order, CAST(d.scheduled_date AS TIMESTAMP)
      FROM wo_links l JOIN wo_latest d USING (hash_key_work_order)
      WHERE d.scheduled_date IS NOT NULL)
