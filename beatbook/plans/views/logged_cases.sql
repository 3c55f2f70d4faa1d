SELECT DISTINCT ON (case_id, model_name) * FROM prediction_log
