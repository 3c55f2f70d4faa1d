SELECT model_name, code, count(*) FILTER (label = code) AS actual, count(*) FILTER (prediction = code) AS answered,
       count(*) FILTER (label = prediction) AS correct, correct / nullif(answered, 0) AS precision_rate,
       correct / nullif(actual, 0) AS recall_rate, 2 * correct / (actual + answered) AS f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS code FROM judged_cases)
GROUP BY model_name, code
