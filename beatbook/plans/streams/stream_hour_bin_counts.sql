SELECT pd_district, ts::DATE + INTERVAL (hour(ts) // 3 * 3) HOUR AS bin_start, count(*) AS incidents,
       count(*) FILTER (sent_at > ts + INTERVAL 24 HOUR) AS late_reports
FROM open_messages
WHERE ts IS NOT NULL AND pd_district IS NOT NULL
GROUP BY ALL
