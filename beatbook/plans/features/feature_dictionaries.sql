SELECT feature, term, row_number() OVER (PARTITION BY feature ORDER BY term) - 1 AS code, count(*) AS incidents
FROM feature_terms
WHERE term IS NOT NULL AND feature IN ('hour', 'day', 'district', 'address', 'category')
GROUP BY feature, term
