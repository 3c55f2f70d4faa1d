SELECT category, count(*) AS incidents FROM tidy_incidents WHERE category IS NOT NULL GROUP BY category
