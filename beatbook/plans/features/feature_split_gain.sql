WITH shares AS (
    SELECT feature, term,
           count(*) OVER (PARTITION BY feature, category) / count(*) OVER (PARTITION BY feature) AS unsplit,
           count(*) OVER (PARTITION BY feature, term, category) / count(*) OVER (PARTITION BY feature, term) AS split
    FROM feature_terms
    WHERE term IS NOT NULL AND category IS NOT NULL
)
SELECT feature, count(term) AS incidents, count(DISTINCT term) AS distinct_terms,
       avg(split - unsplit) AS gini_gain, avg(log2(split / unsplit)) AS entropy_gain
FROM (SELECT unnest(['hour', 'month', 'year', 'day', 'district', 'address']) AS feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
