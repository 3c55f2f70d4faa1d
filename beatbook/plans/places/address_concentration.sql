WITH ranked AS (
    SELECT count(*) AS incidents, row_number() OVER ranking AS place, sum(count(*)) OVER ranking AS covered,
           sum(count(*)) OVER () AS total
    FROM tidy_incidents
    WHERE address IS NOT NULL
    GROUP BY address
    WINDOW ranking AS (ORDER BY count(*) DESC, address)
)
SELECT pct, min(place) AS addresses, max(incidents) AS least_incidents
FROM (SELECT unnest([10, 25, 50, 75, 90, 100]) AS pct)
JOIN ranked ON 100 * covered >= pct * total
GROUP BY pct
