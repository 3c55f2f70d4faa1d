WITH terms AS (
    SELECT message_id, unnest(['hour', 'day', 'district', 'address']) AS feature,
           unnest([hour, day_of_week, pd_district, address]) AS term
    FROM open_messages
), coded AS (
    SELECT message_id, feature,
           coalesce(code, (SELECT count(*) FROM code_book WHERE code_book.feature = terms.feature)) AS given
    FROM terms LEFT JOIN lowest_codes USING (feature, term)
), best AS (
    SELECT message_id, label AS prediction,
           -sum(ln(code_stdev) + pow((given - code_mean) / code_stdev, 2) / 2) AS score
    FROM coded JOIN (SELECT * FROM class_moments WHERE usable) USING (feature)
    GROUP BY message_id, label
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY score DESC, label) = 1
)
SELECT message_id, incident_id, prediction, term AS predicted, term = category AS matched
FROM open_messages LEFT JOIN best USING (message_id) LEFT JOIN category_terms ON code = prediction
