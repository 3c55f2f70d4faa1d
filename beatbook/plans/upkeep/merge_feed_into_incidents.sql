SELECT * FROM merged_incidents
