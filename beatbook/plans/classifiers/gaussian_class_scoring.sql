WITH coded AS (
    SELECT report_id, feature,
           coalesce(code, (SELECT count(*) FROM code_book WHERE code_book.feature = report_terms.feature)) AS given
    FROM report_terms LEFT JOIN lowest_codes USING (feature, term)
), best AS (
    SELECT report_id, label AS prediction,
           -sum(ln(code_stdev * sqrt(2 * pi())) + pow((given - code_mean) / code_stdev, 2) / 2) AS log_density
    FROM coded JOIN (SELECT * FROM class_moments WHERE usable) USING (feature)
    GROUP BY report_id, label
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY log_density DESC, label) = 1
)
SELECT report_id, prediction, term AS predicted, log_density
FROM unlabeled_incidents LEFT JOIN best USING (report_id) LEFT JOIN category_terms ON code = prediction
