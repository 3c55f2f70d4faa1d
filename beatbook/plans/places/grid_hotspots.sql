WITH cells AS (
    SELECT cell_x, cell_y, sum(n)::BIGINT AS incidents,
           first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_category
    FROM (SELECT *, count(*) AS n FROM located_incidents GROUP BY ALL)
    GROUP BY ALL
)
SELECT own.cell_x, own.cell_y, own.incidents, sum(near.incidents)::BIGINT AS nearby, own.top_category
FROM cells own
JOIN cells near ON near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1 AND abs(near.cell_y - own.cell_y) <= 1
GROUP BY ALL
