SELECT trim(piece) AS street, count(*) AS mentions
FROM (SELECT unnest(string_split(address, '/')[1:2]) AS piece FROM tidy_incidents)
WHERE trim(piece) <> ''
GROUP BY street
