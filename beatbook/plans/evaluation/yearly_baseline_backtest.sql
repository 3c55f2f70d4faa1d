WITH used AS (
    SELECT year(ts)::INTEGER AS ts_year, address, category
    FROM tidy_incidents
    WHERE ts IS NOT NULL AND category IS NOT NULL
), history AS (
    SELECT years.ts_year, address, category
    FROM (SELECT DISTINCT ts_year FROM used) years JOIN used ON used.ts_year < years.ts_year
), city AS (
    SELECT ts_year, first(category ORDER BY n DESC, category) AS city_guess
    FROM (SELECT ts_year, category, count(*) AS n FROM history GROUP BY ALL)
    GROUP BY ALL
), own AS (
    SELECT ts_year, address, first(category ORDER BY n DESC, category) AS own_guess
    FROM (SELECT *, count(*) AS n FROM history GROUP BY ALL)
    GROUP BY ALL
)
SELECT ts_year, count(*) AS cases, count(*) FILTER (category = city_guess) AS city_correct,
       count(*) FILTER (category = coalesce(own_guess, city_guess)) AS address_correct
FROM used JOIN city USING (ts_year) LEFT JOIN own USING (ts_year, address)
GROUP BY ts_year
