SELECT antecedent, consequent, year(ts)::INTEGER AS ts_year,
       count(*) FILTER (fires AND list_contains(basket, consequent)) AS freq,
       count(*) FILTER (fires) AS antecedent_freq,
       count(*) FILTER (fires AND list_contains(basket, consequent)) / nullif(count(*) FILTER (fires), 0) AS confidence,
       overall_confidence
FROM (
    SELECT antecedent, consequent, confidence AS overall_confidence, ts, basket,
           list_has_all(basket, antecedent) AS fires
    FROM incident_rules JOIN incident_baskets ON ts IS NOT NULL
)
GROUP BY antecedent, consequent, ts_year, overall_confidence
