SELECT grouping(category, pd_district, day_of_week, resolution, hour_bin)::INTEGER AS rolled_up,
       category, pd_district, day_of_week, resolution, hour_bin, count(*) AS incidents
FROM (SELECT *, (hour(ts) // 3 * 3) || '~' || (hour(ts) // 3 * 3 + 3) AS hour_bin FROM tidy_incidents)
GROUP BY CUBE (category, pd_district, day_of_week, resolution, hour_bin)
HAVING count(*) > 0
