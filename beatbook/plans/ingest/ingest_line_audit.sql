SELECT file_name, count(*) AS total,
       count(*) FILTER (outcome = 'headers') AS headers,
       count(*) FILTER (outcome = 'blanks') AS blanks,
       count(*) FILTER (outcome = 'bad_fields') AS bad_fields,
       count(*) FILTER (outcome = 'bad_ts') AS bad_ts,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM export_lines
GROUP BY file_name
