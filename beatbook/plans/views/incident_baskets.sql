SELECT incident_id, ts,
       list_sort(list_distinct([hour, category, day_of_week, pd_district, resolution, address])) AS basket
FROM tidy_incidents
