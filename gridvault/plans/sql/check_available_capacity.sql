SELECT r.reading_id, r.plant_id, r.reading_timestamp, r.available_capacity_mw,
       coalesce((SELECT p.installed_capacity FROM plant p WHERE p.plant_id = r.plant_id
                   AND p.last_updated <= r.reading_timestamp
                 ORDER BY p.last_updated DESC, p.extracted_at DESC LIMIT 1),
                (SELECT p.installed_capacity FROM plant p WHERE p.plant_id = r.plant_id
                 ORDER BY p.last_updated, p.extracted_at LIMIT 1)) AS installed_capacity,
       CASE WHEN NOT EXISTS (SELECT 1 FROM plant p WHERE p.plant_id = r.plant_id) THEN 'unknown_plant'
            ELSE 'over_capacity' END AS reason
FROM generation_reading r
WHERE NOT EXISTS (SELECT 1 FROM plant p WHERE p.plant_id = r.plant_id)
   OR r.available_capacity_mw >
      coalesce((SELECT p.installed_capacity FROM plant p WHERE p.plant_id = r.plant_id
                  AND p.last_updated <= r.reading_timestamp
                ORDER BY p.last_updated DESC, p.extracted_at DESC LIMIT 1),
               (SELECT p.installed_capacity FROM plant p WHERE p.plant_id = r.plant_id
                ORDER BY p.last_updated, p.extracted_at LIMIT 1))
