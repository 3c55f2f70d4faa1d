SELECT rest.items AS antecedent, single.items[1] AS consequent, whole.freq, rest.freq AS antecedent_freq,
       single.freq AS consequent_freq, whole.freq / rest.freq AS confidence,
       whole.freq / rest.freq - single.freq / (SELECT count(*) FROM incidents) AS interest
FROM (SELECT *, unnest(items) AS item FROM incident_itemsets WHERE len(items) >= 3) whole
JOIN incident_itemsets single ON single.items = [whole.item]
JOIN incident_itemsets rest ON rest.items = [other FOR other IN whole.items IF other <> whole.item]
