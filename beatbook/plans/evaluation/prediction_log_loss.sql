WITH chances AS (
    SELECT model_name, coalesce(nullif(CASE WHEN label >= 0 THEN probabilities[label + 1] END, 'NaN'), 0) AS p
    FROM logged_cases
    WHERE label IS NOT NULL
)
SELECT model_name, count(*) AS cases, count(*) FILTER (p < 1e-15) AS floored,
       sum(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS total_loss, total_loss / cases AS mean_loss
FROM chances
GROUP BY model_name
