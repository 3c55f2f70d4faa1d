WITH unlisted AS (
    SELECT feature, term
    FROM feature_terms
    WHERE term IS NOT NULL AND feature IN ('hour', 'day', 'district', 'address', 'category')
    EXCEPT
    SELECT feature, term FROM code_book
)
SELECT *, false AS is_new FROM code_book
UNION ALL
SELECT feature, coalesce(highest, -1) + row_number() OVER (PARTITION BY feature ORDER BY term), term, true
FROM unlisted LEFT JOIN (SELECT feature, max(code) AS highest FROM code_book GROUP BY feature) USING (feature)
