SELECT model_name, count(*) AS cases, count(label = prediction) AS judged,
       count(*) FILTER (label = prediction) AS correct, correct / nullif(judged, 0) AS accuracy,
       (judged - correct) / nullif(judged, 0) AS error_rate,
       (judged - max(same_label)) / nullif(judged, 0) AS baseline_error
FROM (SELECT *, count(label = prediction) OVER (PARTITION BY model_name, label) AS same_label FROM logged_cases)
GROUP BY model_name
