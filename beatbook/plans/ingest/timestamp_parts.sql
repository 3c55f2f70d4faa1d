SELECT incident_id, year(ts)::INTEGER AS ts_year, month(ts)::INTEGER AS ts_month, day(ts)::INTEGER AS ts_day,
       hour(ts)::INTEGER AS ts_hour, minute(ts)::INTEGER AS ts_minute, second(ts)::INTEGER AS ts_second,
       hour AS hour_token, dayname(ts) AS weekday_name, day_of_week = dayname(ts) AS weekday_agrees
FROM tidy_incidents
