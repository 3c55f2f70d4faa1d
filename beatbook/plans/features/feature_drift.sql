WITH counts AS (
    SELECT feature, term, count(incident_id) AS stored, count(report_id) AS reported
    FROM (SELECT * FROM feature_terms UNION ALL BY NAME SELECT * FROM report_terms)
    WHERE term IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, stored / nullif(sum(stored) OVER whole, 0) - reported / nullif(sum(reported) OVER whole, 0) AS difference
    FROM counts
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (stored = 0) AS unseen_terms,
       coalesce(sum(reported) FILTER (stored = 0), 0)::BIGINT AS unseen_reports, sum(abs(difference)) / 2 AS distance
FROM (SELECT unnest(['hour', 'day', 'district', 'address']) AS feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
