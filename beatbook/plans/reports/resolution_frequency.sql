SELECT resolution, count(*) AS incidents FROM tidy_incidents WHERE resolution IS NOT NULL GROUP BY resolution
