SELECT incident_id, category, descript, day_of_week, pd_district, resolution, address FROM tidy_incidents
