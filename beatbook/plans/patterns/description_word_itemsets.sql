WITH RECURSIVE baskets AS (
    SELECT list_sort(list_distinct(regexp_extract_all(lower(descript), '\pL+'))) AS basket, count(*) AS n
    FROM incidents
    WHERE regexp_matches(descript, '\pL')
    GROUP BY basket
), itemsets AS (
    SELECT []::VARCHAR[] AS words, 0::BIGINT AS freq
    UNION ALL
    SELECT list_append(words, word), sum(n)::BIGINT
    FROM itemsets
    JOIN (SELECT *, unnest(basket) AS word FROM baskets)
        ON word > coalesce(words[-1], '') AND list_has_all(basket, words)
    GROUP BY words, word
    HAVING 1000 * sum(n) >= 15 * (SELECT sum(n) FROM baskets)
)
SELECT * FROM itemsets WHERE len(words) >= 2
