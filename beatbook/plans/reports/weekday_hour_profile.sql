WITH used AS (
    SELECT incident_id, pd_district, day_of_week, hour(ts) AS ts_hour
    FROM tidy_incidents JOIN weekdays USING (day_of_week)
    WHERE ts IS NOT NULL AND pd_district IS NOT NULL
), slots AS (
    SELECT pd_district, day_of_week, ts_hour, count(incident_id) AS incidents
    FROM (SELECT * FROM weekdays, (SELECT DISTINCT pd_district FROM used), range(24) hours(ts_hour))
    LEFT JOIN used USING (pd_district, day_of_week, ts_hour)
    GROUP BY ALL
)
SELECT pd_district, day_of_week, ts_hour::INTEGER AS ts_hour, incidents,
       incidents / sum(incidents) OVER (PARTITION BY pd_district) AS share,
       sum(incidents) OVER (PARTITION BY day_of_week, ts_hour) / sum(incidents) OVER () AS city_share
FROM slots
