WITH coded AS (
    SELECT incident_id, feature, code AS listed,
           coalesce(code, (SELECT count(*) FROM code_book WHERE code_book.feature = feature_terms.feature)) AS given
    FROM feature_terms LEFT JOIN lowest_codes USING (feature, term)
)
SELECT incident_id,
       min(given) FILTER (feature = 'hour') AS hour_code,
       min(given) FILTER (feature = 'day') AS day_code,
       min(given) FILTER (feature = 'district') AS district_code,
       min(given) FILTER (feature = 'address') AS address_code,
       min(listed) FILTER (feature = 'category') AS label
FROM coded
GROUP BY incident_id
HAVING label IS NOT NULL
