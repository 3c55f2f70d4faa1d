SELECT report_id, strftime(ts, '%H') AS hour, tidy(day_of_week) AS day_of_week, tidy(pd_district) AS pd_district,
       tidy(address) AS address
FROM unlabeled_incidents
