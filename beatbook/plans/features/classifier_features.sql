SELECT incident_id, category, hour, strftime(ts, '%m') AS month, year(ts)::VARCHAR AS year, day_of_week AS day,
       pd_district AS district, address
FROM tidy_incidents
