WITH held AS (
    SELECT DISTINCT ts, address, category
    FROM tidy_incidents
    WHERE ts IS NOT NULL AND address IS NOT NULL AND category IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS occurrences FROM held
)
SELECT one.category, other.category AS other_category, count(*) AS together,
       count(*) / one.occurrences AS confidence,
       confidence - other.occurrences / (SELECT count(DISTINCT (ts, address)) FROM held) AS interest
FROM counted one
JOIN counted other ON one.ts = other.ts AND one.address = other.address AND one.category <> other.category
GROUP BY one.category, other.category, one.occurrences, other.occurrences
