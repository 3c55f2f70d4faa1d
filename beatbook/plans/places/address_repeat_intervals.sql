SELECT incident_id, (micros - max(micros) OVER earlier) // 1000000 AS gap_seconds, count(*) OVER week AS prior_week
FROM (SELECT *, epoch_us(ts) AS micros FROM tidy_incidents WHERE ts IS NOT NULL AND address IS NOT NULL)
WINDOW earlier AS (PARTITION BY address ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       week AS (PARTITION BY address ORDER BY micros RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
