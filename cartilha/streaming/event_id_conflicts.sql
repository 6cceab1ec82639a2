SELECT event_id, n_rows, n_versions
FROM (SELECT event_id, count(*) AS n_rows FROM accepted_events GROUP BY event_id)
JOIN (SELECT event_id, count(*) AS n_versions FROM stream_dedup GROUP BY event_id) USING (event_id)
WHERE n_versions > 1
