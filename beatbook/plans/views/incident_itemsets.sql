SELECT list_filter(basket, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS items, count(*) AS freq
FROM (SELECT basket, unnest(range(1, 1 << len(basket))) AS mask FROM incident_baskets)
GROUP BY items
HAVING 1000 * count(*) >= 15 * (SELECT count(*) FROM incidents)
