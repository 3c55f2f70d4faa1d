SELECT address, x, y, count(*) AS incidents, row_number() OVER (ORDER BY count(*) DESC, address, x, y) AS point_no
FROM tidy_incidents
WHERE address IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY address, x, y
