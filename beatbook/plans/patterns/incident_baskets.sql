SELECT incident_id, basket AS items FROM incident_baskets
