SELECT *,
       CASE WHEN line_no = 1 THEN 'headers'
            WHEN regexp_full_match(line, '[\pZ\t-\r\x85]*') THEN 'blanks'
            WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,){9}') THEN 'bad_fields'
            WHEN strftime(try_strptime(fields[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM fields[1]
                THEN 'bad_ts'
            WHEN NOT regexp_full_match(fields[8] || ',' || fields[9] || ',', '(([+-]?\d+(\.\d+)?)?,){2}')
                THEN 'bad_number'
            ELSE 'accepted'
       END AS outcome
FROM (
    SELECT *,
           [CASE WHEN field[1] = '"' THEN field[2:-2] ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM incident_lines
)
