SELECT CAST(reading_timestamp AS DATE) AS reading_date, asset_type, count(DISTINCT asset_id) AS approx_assets
FROM measurement GROUP BY ALL
