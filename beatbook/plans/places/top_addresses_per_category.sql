SELECT category, (row_number() OVER ranking)::INTEGER AS point_no, address, x, y, count(*) AS incidents,
       sum(count(*)) OVER ranking / sum(count(*)) OVER (PARTITION BY category) AS covered
FROM tidy_incidents
WHERE category IS NOT NULL AND address IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY category, address, x, y
WINDOW ranking AS (PARTITION BY category ORDER BY count(*) DESC, address, x, y)
QUALIFY point_no <= 25
