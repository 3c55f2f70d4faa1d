WITH states AS (
    SELECT *, false AS is_new FROM incidents UNION ALL BY NAME SELECT *, true AS is_new FROM merged_incidents
), baskets AS (
    SELECT is_new, count(*) OVER (PARTITION BY is_new) AS total,
           list_sort(list_distinct([
               strftime(ts, '%H'), tidy(category), tidy(day_of_week), tidy(pd_district), tidy(resolution), tidy(address)
           ])) AS basket
    FROM states
), itemsets AS (
    SELECT is_new, total, list_filter(basket, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS items,
           count(*) AS freq
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
    GROUP BY is_new, total, items
    HAVING 1000 * count(*) >= 15 * total
), rules AS (
    SELECT whole.is_new, rest.items AS antecedent, whole.item AS consequent, whole.freq,
           whole.freq / rest.freq AS confidence, whole.freq / rest.freq - single.freq / whole.total AS interest
    FROM (SELECT *, unnest(items) AS item FROM itemsets WHERE len(items) >= 3) whole
    JOIN itemsets single ON single.is_new = whole.is_new AND single.items = [whole.item]
    JOIN itemsets rest
      ON rest.is_new = whole.is_new AND rest.items = [other FOR other IN whole.items IF other <> whole.item]
)
SELECT antecedent, consequent,
       earlier.freq AS old_freq, earlier.confidence AS old_confidence, earlier.interest AS old_interest,
       later.freq AS new_freq, later.confidence AS new_confidence, later.interest AS new_interest
FROM (SELECT * FROM rules WHERE NOT is_new) earlier
FULL JOIN (SELECT * FROM rules WHERE is_new) later USING (antecedent, consequent)
