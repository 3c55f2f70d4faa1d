SELECT report_id, unnest(['hour', 'day', 'district', 'address']) AS feature,
       unnest([hour, day_of_week, pd_district, address]) AS term
FROM tidy_reports
