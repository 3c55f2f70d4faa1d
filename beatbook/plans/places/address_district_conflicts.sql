SELECT address, count(*) AS districts, first(pd_district ORDER BY n DESC, pd_district) AS usual_district,
       sum(n)::BIGINT AS incidents, (sum(n) - max(n))::BIGINT AS elsewhere
FROM (SELECT address, pd_district, count(*) AS n FROM tidy_incidents GROUP BY ALL)
WHERE address IS NOT NULL AND pd_district IS NOT NULL
GROUP BY address
HAVING districts > 1
