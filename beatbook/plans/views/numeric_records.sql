SELECT line_id, codes[1] AS hour, codes[2] AS day, codes[3] AS district, codes[4] AS address, codes[5] AS label
FROM (
    SELECT line_id, [try_cast(trim(field) AS BIGINT) FOR field IN string_split(line, ',')] AS codes
    FROM encoded_lines
    WHERE regexp_full_match(line || ',', '( *\d{1,9} *,){5}')
)
