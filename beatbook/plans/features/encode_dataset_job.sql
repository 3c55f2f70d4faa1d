SELECT line_id,
       dense_rank() OVER (ORDER BY hour) - 1 AS hour_code,
       dense_rank() OVER (ORDER BY day_of_week) - 1 AS day_code,
       dense_rank() OVER (ORDER BY pd_district) - 1 AS district_code,
       dense_rank() OVER (ORDER BY address) - 1 AS address_code,
       dense_rank() OVER (ORDER BY category) - 1 AS label
FROM export_records
WHERE category IS NOT NULL AND day_of_week IS NOT NULL AND pd_district IS NOT NULL AND address IS NOT NULL
