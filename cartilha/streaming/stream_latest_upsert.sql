SELECT co_municipio, event_type, event_id, event_ts, pc_alfabetizado, meta_2025, gap_meta_2025,
       fonte, message_id
FROM accepted_events
WHERE co_municipio IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY co_municipio, event_type ORDER BY event_ts DESC, publish_ts DESC, message_id DESC)
