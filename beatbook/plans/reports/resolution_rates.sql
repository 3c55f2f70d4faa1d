WITH counts AS (
    SELECT category, pd_district, resolution, count(*) AS n, count(*) FILTER (resolution <> 'None') AS solved
    FROM tidy_incidents
    WHERE category IS NOT NULL AND pd_district IS NOT NULL AND resolution IS NOT NULL
    GROUP BY ALL
)
SELECT category, pd_district, sum(n)::BIGINT AS incidents, sum(solved)::BIGINT AS resolved,
       sum(solved) / sum(n) AS resolved_rate,
       sum(sum(solved)) OVER (PARTITION BY category) / sum(sum(n)) OVER (PARTITION BY category) AS city_rate,
       first(resolution ORDER BY n DESC, resolution) FILTER (solved > 0) AS top_resolution
FROM counts
GROUP BY category, pd_district
