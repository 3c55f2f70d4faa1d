WITH RECURSIVE busy AS (
    SELECT cell_x, cell_y, count(*) AS incidents, row_number() OVER (ORDER BY cell_x, cell_y) AS cell
    FROM located_incidents
    GROUP BY cell_x, cell_y
    QUALIFY count(*) >= avg(count(*)) OVER ()
), touching AS (
    SELECT own.cell, near.cell AS neighbour
    FROM busy own
    JOIN busy near ON abs(near.cell_x - own.cell_x) <= 1 AND abs(near.cell_y - own.cell_y) <= 1
), reached AS (
    SELECT cell AS origin, cell FROM busy
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell) WHERE origin < neighbour
)
SELECT own.cell_x, own.cell_y, own.incidents, region.cell_x AS region_x, region.cell_y AS region_y,
       count(*) OVER (PARTITION BY origin) AS region_cells,
       (sum(own.incidents) OVER (PARTITION BY origin))::BIGINT AS region_incidents
FROM busy own
JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
JOIN busy region ON region.cell = origin
