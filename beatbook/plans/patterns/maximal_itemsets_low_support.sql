WITH baskets AS (
    SELECT list_sort(list_distinct([
               'hour=' || hour, 'category=' || category, 'day_of_week=' || day_of_week,
               'pd_district=' || pd_district, 'resolution=' || resolution, 'address=' || address
           ])) AS basket
    FROM tidy_incidents
), itemsets AS (
    SELECT list_filter(basket, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS items, count(*) AS freq
    FROM (SELECT basket, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
    GROUP BY items
    HAVING 1000 * count(*) >= (SELECT count(*) FROM baskets)
)
SELECT *
FROM itemsets
ANTI JOIN (
    SELECT [other FOR other IN items IF other <> item] AS items
    FROM (SELECT items, unnest(items) AS item FROM itemsets)
) USING (items)
