WITH used AS (
    SELECT category, date_trunc('month', ts)::DATE AS ts_month
    FROM tidy_incidents
    WHERE ts IS NOT NULL AND category IS NOT NULL
), span AS (
    SELECT min(ts_month) AS first_month,
           unnest(generate_series(min(ts_month), max(ts_month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM used
)
SELECT category, month_start, count(*) FILTER (age = 0) AS incidents,
       count(*) FILTER (age BETWEEN 0 AND 11) AS trailing_year,
       CASE WHEN datediff('month', first_month, month_start) >= 12
            THEN count(*) FILTER (age = 0) - count(*) FILTER (age = 12)
       END AS year_change
FROM (SELECT *, datediff('month', ts_month, month_start) AS age FROM used, span)
GROUP BY category, month_start, first_month
