SELECT line_id,
       (SELECT term FROM code_book WHERE feature = 'hour' AND code = record.hour) AS hour_token,
       (SELECT term FROM code_book WHERE feature = 'day' AND code = record.day) AS day_of_week,
       (SELECT term FROM code_book WHERE feature = 'district' AND code = record.district) AS pd_district,
       (SELECT term FROM code_book WHERE feature = 'address' AND code = record.address) AS address,
       (SELECT term FROM code_book WHERE feature = 'category' AND code = record.label) AS category
FROM numeric_records record
