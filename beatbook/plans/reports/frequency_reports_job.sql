SELECT report, row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, entry)::INTEGER AS entry_no, entry,
       count(*) AS incidents
FROM (
    SELECT unnest(['categories', 'districts', 'resolutions']) AS report,
           unnest([category, pd_district, resolution]) AS entry
    FROM export_records
)
WHERE entry IS NOT NULL
GROUP BY report, entry
UNION ALL
SELECT 'days', day_no, day_of_week, count(line_id)
FROM weekdays LEFT JOIN export_records USING (day_of_week)
GROUP BY day_no, day_of_week
UNION ALL
SELECT 'addresses', row_number() OVER (ORDER BY count(*) DESC, address, x, y)::INTEGER AS point_no, address, count(*)
FROM export_records
WHERE address IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
GROUP BY address, x, y
QUALIFY point_no <= 25
UNION ALL
SELECT 'hours_' || width, row_number() OVER (PARTITION BY width ORDER BY bin)::INTEGER,
       concat(bin * width, '~', (bin + 1) * width), count(*)
FROM (SELECT width, hour(ts) // width AS bin FROM (SELECT ts, unnest([1, 2, 3]) AS width FROM export_records))
GROUP BY width, bin
