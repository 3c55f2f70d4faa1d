SELECT DISTINCT message_id, incident_id, sent_at, ts, strftime(ts, '%H') AS hour, tidy(category) AS category,
       tidy(day_of_week) AS day_of_week, tidy(pd_district) AS pd_district, tidy(resolution) AS resolution,
       tidy(address) AS address, x, y
FROM incident_feed
WHERE kind = 'open'
