SELECT unnest(range(1, 8))::INTEGER AS day_no,
       unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_of_week
