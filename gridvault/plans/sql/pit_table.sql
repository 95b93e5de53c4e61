-- needs: pp_attr pp_status
SELECT h.hk AS hash_key_power_plant, d AS snapshot_date,
       (SELECT max(a.start_date) FROM pp_attr a WHERE a.hash_key_power_plant = h.hk AND a.start_date <= d
          AND (a.end_date IS NULL OR d < a.end_date)) AS attributes_start_date,
       (SELECT max(s.start_date) FROM pp_status s WHERE s.hash_key_power_plant = h.hk AND s.start_date <= d
          AND (s.end_date IS NULL OR d < s.end_date)) AS status_start_date
FROM (SELECT DISTINCT sha256(plant_code) AS hk FROM plant) h,
     (SELECT unnest(generate_series(min(extracted_at)::DATE, max(extracted_at)::DATE, INTERVAL 1 DAY))::DATE AS d
      FROM plant) days
