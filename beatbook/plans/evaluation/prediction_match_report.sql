SELECT model_name, case_id, label = prediction AS matched,
       coalesce(truth.term, label::VARCHAR) AS true_category,
       coalesce(answer.term, prediction::VARCHAR) AS predicted_category,
       CASE WHEN matched THEN 'True' ELSE 'False' END || ': ' || true_category || ', ' || predicted_category
           AS report_line
FROM judged_cases
LEFT JOIN category_terms truth ON truth.code = label
LEFT JOIN category_terms answer ON answer.code = prediction
