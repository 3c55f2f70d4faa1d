SELECT items, len(items)::INTEGER AS item_count, freq, freq / (SELECT count(*) FROM incidents) AS support
FROM incident_itemsets
