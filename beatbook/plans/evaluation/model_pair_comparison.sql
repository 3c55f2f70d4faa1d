WITH answers AS (SELECT *, label = prediction AS is_right FROM judged_cases)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS cases,
       count(*) FILTER (a.prediction = b.prediction) AS same_answer,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b,
       (only_a - only_b) / cases AS accuracy_gap
FROM answers a JOIN answers b ON a.case_id = b.case_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
