WITH baskets AS (
    SELECT pd_district, count(*) OVER (PARTITION BY pd_district) AS total,
           list_sort(list_distinct([hour, category, day_of_week, resolution, address])) AS basket
    FROM tidy_incidents
    WHERE pd_district IS NOT NULL
), itemsets AS (
    SELECT pd_district, total, list_filter(basket, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS items,
           count(*) AS freq
    FROM (SELECT *, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
    GROUP BY ALL
    HAVING 1000 * count(*) >= 15 * total
)
SELECT whole.pd_district, rest.items AS antecedent, single.items[1] AS consequent, whole.freq,
       whole.freq / rest.freq AS confidence, whole.freq / rest.freq - single.freq / whole.total AS interest
FROM (SELECT *, unnest(items) AS item FROM itemsets WHERE len(items) >= 3) whole
JOIN itemsets single ON single.pd_district = whole.pd_district AND single.items = [whole.item]
JOIN itemsets rest
    ON rest.pd_district = whole.pd_district AND rest.items = [other FOR other IN whole.items IF other <> whole.item]
