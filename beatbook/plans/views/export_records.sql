SELECT line_id, ts, strftime(ts, '%H') AS hour, tidy(category) AS category, tidy(descript) AS descript,
       tidy(day_of_week) AS day_of_week, tidy(pd_district) AS pd_district, tidy(resolution) AS resolution,
       tidy(address) AS address, x, y
FROM (
    SELECT line_id, try_cast(fields[1] AS TIMESTAMP) AS ts, fields[2] AS category, fields[3] AS descript,
           fields[4] AS day_of_week, fields[5] AS pd_district, fields[6] AS resolution, fields[7] AS address,
           try_cast(fields[8] AS DOUBLE) AS x, try_cast(fields[9] AS DOUBLE) AS y
    FROM export_lines
    WHERE outcome = 'accepted'
)
