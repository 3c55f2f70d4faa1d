WITH baskets AS (
    SELECT list_distinct([hour, category, day_of_week, pd_district, resolution, address]) AS basket FROM open_messages
)
SELECT antecedent, consequent, confidence AS mined_confidence, count(basket) AS fired,
       count(*) FILTER (list_contains(basket, consequent)) AS confirmed, confirmed / nullif(fired, 0) AS live_confidence
FROM incident_rules LEFT JOIN baskets ON list_has_all(basket, antecedent)
GROUP BY antecedent, consequent, confidence
