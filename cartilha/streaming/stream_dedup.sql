SELECT DISTINCT * EXCLUDE (payload_json, message_id, publish_ts) FROM accepted_events
