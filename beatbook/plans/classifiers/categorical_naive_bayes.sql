WITH trained AS (
    SELECT feature, term, category, count(*) AS n
    FROM feature_terms
    WHERE term IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), priors AS (
    SELECT category, count(*) AS prior FROM tidy_incidents WHERE category IS NOT NULL GROUP BY category
), factors AS (
    SELECT report_id, category, prior, (coalesce(n, 0) + 1) / (coalesce(filled, 0) + terms) AS factor
    FROM (SELECT * FROM report_terms, priors)
    LEFT JOIN (
        SELECT feature, term, count(*) OVER (PARTITION BY feature) AS terms FROM trained GROUP BY feature, term
    ) USING (feature, term)
    LEFT JOIN (SELECT feature, category, sum(n) AS filled FROM trained GROUP BY ALL) USING (feature, category)
    LEFT JOIN trained USING (feature, term, category)
), shares AS (
    SELECT report_id, category, score / sum(score) OVER (PARTITION BY report_id) AS share
    FROM (
        SELECT report_id, category, prior * coalesce(product(factor), 1) AS score
        FROM factors
        GROUP BY report_id, category, prior
    )
)
SELECT report_id, first(category ORDER BY round(share, 13) DESC, category) AS predicted, max(share) AS probability
FROM unlabeled_incidents LEFT JOIN shares USING (report_id)
GROUP BY report_id
