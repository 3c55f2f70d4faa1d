SELECT label, records,
       min(code_mean) FILTER (feature = 'hour') AS hour_mean,
       min(code_stdev) FILTER (feature = 'hour') AS hour_stdev,
       min(code_mean) FILTER (feature = 'day') AS day_mean,
       min(code_stdev) FILTER (feature = 'day') AS day_stdev,
       min(code_mean) FILTER (feature = 'district') AS district_mean,
       min(code_stdev) FILTER (feature = 'district') AS district_stdev,
       min(code_mean) FILTER (feature = 'address') AS address_mean,
       min(code_stdev) FILTER (feature = 'address') AS address_stdev
FROM class_moments
GROUP BY label, records
