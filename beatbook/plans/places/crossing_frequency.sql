WITH counts AS (
    SELECT least(one, two) AS street_a, greatest(one, two) AS street_b, category, count(*) AS n
    FROM (
        SELECT trim(split_part(address, '/', 1)) AS one, trim(split_part(address, '/', 2)) AS two, category
        FROM tidy_incidents
    )
    WHERE one <> '' AND two <> '' AND one <> two
    GROUP BY ALL
)
SELECT street_a, street_b, sum(n)::BIGINT AS incidents,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM counts
GROUP BY ALL
