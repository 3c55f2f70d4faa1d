WITH baskets AS (
    SELECT list_sort(list_distinct([hour, category, day_of_week, pd_district, resolution, address])) AS basket
    FROM export_records
), itemsets AS (
    SELECT list_filter(basket, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS items, count(*) AS freq
    FROM (SELECT basket, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
    GROUP BY items
    HAVING 1000 * count(*) >= 15 * (SELECT count(*) FROM baskets)
)
SELECT rest.items AS antecedent, single.items[1] AS consequent, whole.freq, rest.freq AS antecedent_freq,
       single.freq AS consequent_freq, whole.freq / rest.freq AS confidence,
       whole.freq / rest.freq - single.freq / (SELECT count(*) FROM baskets) AS interest
FROM (SELECT *, unnest(items) AS item FROM itemsets WHERE len(items) >= 3) whole
JOIN itemsets single ON single.items = [whole.item]
JOIN itemsets rest ON rest.items = [other FOR other IN whole.items IF other <> whole.item]
