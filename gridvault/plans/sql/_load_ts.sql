load_ts AS (SELECT min(extracted_at) AS ts FROM plant)
