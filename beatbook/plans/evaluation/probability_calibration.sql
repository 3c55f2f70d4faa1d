SELECT model_name, least(floor(10 * p), 9)::INTEGER AS band, count(*) AS cases, avg(p) AS mean_probability,
       count(*) FILTER (label = prediction) / count(*) AS accuracy
FROM (SELECT *, probabilities[prediction + 1] AS p FROM judged_cases WHERE prediction >= 0)
WHERE isfinite(p) AND p BETWEEN 0 AND 1
GROUP BY model_name, band
