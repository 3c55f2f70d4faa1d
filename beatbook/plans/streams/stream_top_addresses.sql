SELECT row_number() OVER (ORDER BY count(*) DESC, address, x, y)::INTEGER AS point_no, address, x, y,
       count(*) AS incidents
FROM open_messages
WHERE address IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY address, x, y
QUALIFY point_no <= 25
