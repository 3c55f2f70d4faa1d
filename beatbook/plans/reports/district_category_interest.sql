WITH used AS (
    SELECT * FROM tidy_incidents WHERE pd_district IS NOT NULL AND category IS NOT NULL
), pairs AS (
    SELECT pd_district, category, count(incident_id) AS incidents
    FROM (SELECT * FROM (SELECT DISTINCT pd_district FROM used), (SELECT DISTINCT category FROM used))
    LEFT JOIN used USING (pd_district, category)
    GROUP BY ALL
)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY pd_district) AS confidence,
       confidence - sum(incidents) OVER (PARTITION BY category) / sum(incidents) OVER () AS interest
FROM pairs
