SELECT day_no, day_of_week, count(incident_id) AS incidents
FROM weekdays LEFT JOIN tidy_incidents USING (day_of_week)
GROUP BY ALL
