-- needs: facts
SELECT sk_date, CASE WHEN sk_power_plant IS NOT NULL THEN 'power_plant' WHEN sk_substation IS NOT NULL THEN 'substation'
                     ELSE 'transmission_line' END AS asset_kind,
       count(*) FILTER (WHERE sk_junk_flags = 25) AS n_in_operation, count(*) AS n_reported
FROM fact_asset_status GROUP BY ALL
