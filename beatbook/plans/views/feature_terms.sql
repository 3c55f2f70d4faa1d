SELECT incident_id, category,
       unnest(['hour', 'month', 'year', 'day', 'district', 'address', 'category', 'resolution']) AS feature,
       unnest([hour, strftime(ts, '%m'), year(ts)::VARCHAR, day_of_week, pd_district, address, category, resolution])
           AS term
FROM tidy_incidents
