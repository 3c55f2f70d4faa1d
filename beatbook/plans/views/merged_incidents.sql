SELECT *, NULL::BIGINT AS message_id FROM incidents WHERE incident_id NOT IN (SELECT incident_id FROM incident_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (kind, sent_at) FROM latest_messages WHERE kind <> 'void'
