SELECT *
FROM incident_feed
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY sent_at DESC, message_id DESC) = 1
