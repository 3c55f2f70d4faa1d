SELECT model_name, scored_at::DATE AS score_date, count(*) AS cases, count(*) FILTER (prediction IS NULL) AS failed,
       count(label = prediction) AS judged, count(*) FILTER (label <> prediction) AS wrong,
       wrong / nullif(judged, 0) AS error_rate
FROM logged_cases
GROUP BY model_name, score_date
