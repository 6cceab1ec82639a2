-- The deliveries that are not rejected.
SELECT event_id, event_type, event_ts, co_municipio, sg_uf, no_municipio, pc_alfabetizado,
       meta_2025, gap_meta_2025, fonte, payload_json, message_id, publish_ts
FROM parsed_messages
WHERE reason IS NULL
