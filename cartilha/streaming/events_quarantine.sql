SELECT message_id, publish_ts, attrs.fonte AS attr_fonte, hex(payload) AS payload_hex, reason
FROM parsed_messages
WHERE reason IS NOT NULL
