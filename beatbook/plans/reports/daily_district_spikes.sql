WITH days AS (
    SELECT pd_district, ts::DATE AS spike_date, count(*) AS incidents
    FROM tidy_incidents
    WHERE ts IS NOT NULL AND pd_district IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(earlier.incidents), 0)::BIGINT AS previous
    FROM days today
    LEFT JOIN days earlier
        ON earlier.pd_district = today.pd_district AND today.spike_date - earlier.spike_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, 28 * incidents / nullif(previous, 0) AS ratio
FROM compared
WHERE incidents >= 3 AND 28 * incidents >= 3 * previous AND spike_date - (SELECT min(spike_date) FROM days) >= 28
