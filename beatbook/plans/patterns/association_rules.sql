SELECT * FROM incident_rules
