SELECT model_name, label, prediction, truth.term AS true_category, answer.term AS predicted_category,
       count(*) AS cases, count(*) / sum(count(*)) OVER (PARTITION BY model_name, label) AS share
FROM judged_cases
LEFT JOIN category_terms truth ON truth.code = label
LEFT JOIN category_terms answer ON answer.code = prediction
GROUP BY model_name, label, prediction, truth.term, answer.term
