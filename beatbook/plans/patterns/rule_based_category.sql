WITH counts AS (
    SELECT grouping(hour, day_of_week, pd_district, address) AS left_out,
           hour, day_of_week, pd_district, address, category, count(*) AS freq
    FROM tidy_incidents
    WHERE category IS NOT NULL
    GROUP BY category, CUBE (hour, day_of_week, pd_district, address)
), rules AS (
    SELECT *, freq / sum(freq) OVER (PARTITION BY hour, day_of_week, pd_district, address) AS confidence
    FROM counts
    WHERE left_out < 15 AND bit_count(left_out) + list_count([hour, day_of_week, pd_district, address]) = 4
    QUALIFY 1000 * freq >= (SELECT count(category) FROM tidy_incidents)
), best AS (
    SELECT report_id, category AS predicted, confidence, freq
    FROM tidy_reports report
    JOIN rules ON (rules.hour IS NULL OR rules.hour = report.hour)
        AND (rules.day_of_week IS NULL OR rules.day_of_week = report.day_of_week)
        AND (rules.pd_district IS NULL OR rules.pd_district = report.pd_district)
        AND (rules.address IS NULL OR rules.address = report.address)
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY confidence DESC, freq DESC, category) = 1
)
SELECT report_id, predicted, confidence, freq FROM unlabeled_incidents LEFT JOIN best USING (report_id)
