SELECT floor(500 * x)::BIGINT AS cell_x, floor(500 * y)::BIGINT AS cell_y, category
FROM tidy_incidents
WHERE isfinite(x + y) AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
