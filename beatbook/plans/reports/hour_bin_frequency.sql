SELECT width, first_hour, concat(first_hour, '~', first_hour + width) AS hour_bin, count(*) AS incidents
FROM (
    SELECT width, (hour(ts) // width * width)::INTEGER AS first_hour
    FROM (SELECT ts, unnest([1, 2, 3]) AS width FROM incidents WHERE ts IS NOT NULL)
)
GROUP BY ALL
