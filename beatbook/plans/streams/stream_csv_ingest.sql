SELECT file_name, count(ts) AS loaded, count(*) - count(ts) AS quarantined, min(ts) AS first_ts, max(ts) AS last_ts
FROM export_lines LEFT JOIN export_records USING (line_id)
WHERE outcome NOT IN ('headers', 'blanks')
GROUP BY file_name
