SELECT pd_district, count(*) AS incidents FROM tidy_incidents WHERE pd_district IS NOT NULL GROUP BY pd_district
