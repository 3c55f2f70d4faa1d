SELECT feature, coalesce(sum(n) FILTER (term IS NULL), 0)::BIGINT AS missing, count(term) AS distinct_terms,
       count(term) FILTER (n = 1) AS single_terms,
       first(term ORDER BY n DESC, term) FILTER (term IS NOT NULL) AS top_term,
       coalesce(max(n) FILTER (term IS NOT NULL), 0) AS top_incidents
FROM (SELECT unnest(['hour', 'month', 'year', 'day', 'district', 'address', 'category', 'resolution']) AS feature)
LEFT JOIN (SELECT feature, term, count(*) AS n FROM feature_terms GROUP BY ALL) USING (feature)
GROUP BY feature
