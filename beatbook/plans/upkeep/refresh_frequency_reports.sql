WITH states AS (
    SELECT *, false AS is_new FROM incidents UNION ALL BY NAME SELECT *, true AS is_new FROM merged_incidents
), spellings AS (
    SELECT is_new, unnest(['categories', 'days', 'districts', 'resolutions', 'addresses', 'hours']) AS report,
           unnest([category, day_of_week, pd_district, resolution, address, strftime(ts, '%H')]) AS spelling
    FROM states
)
SELECT report, entry, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM (SELECT *, tidy(spelling) AS entry FROM spellings)
WHERE entry IS NOT NULL
GROUP BY ALL
