SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS window_start, sg_uf, event_type,
       count(*) AS n_deliveries, avg(pc_alfabetizado) AS mean_result,
       min(pc_alfabetizado) AS min_result, max(pc_alfabetizado) AS max_result
FROM accepted_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
