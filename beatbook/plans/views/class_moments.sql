SELECT *, bool_and(coalesce(code_stdev > 0, false)) OVER (PARTITION BY label) AS usable
FROM (
    SELECT label, feature, count(*) AS records, avg(code) AS code_mean,
           CASE WHEN count(*) > 1 AND min(code) = max(code) THEN 0 ELSE stddev_samp(code) END AS code_stdev
    FROM numeric_records UNPIVOT (code FOR feature IN (hour, day, district, address))
    GROUP BY label, feature
)
