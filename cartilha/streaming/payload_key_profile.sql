SELECT key_name,
       key_name IN ('event_id', 'event_type', 'event_ts', 'co_municipio', 'sg_uf', 'no_municipio',
                    'fonte', 'pc_alfabetizado', 'meta_2025', 'gap_meta_2025') AS is_known,
       count(*) AS n_present, (SELECT count(*) FROM accepted_events) - count(*) AS n_absent,
       min(publish_ts) AS first_seen, max(publish_ts) AS last_seen
FROM (SELECT publish_ts, unnest(list_distinct(json_keys(payload_json))) AS key_name
      FROM accepted_events)
GROUP BY key_name
