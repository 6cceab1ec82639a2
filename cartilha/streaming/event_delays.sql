SELECT fonte, count(delay) AS n_values, min(delay) AS min_s, median(delay) AS median_s,
       quantile_cont(delay, 0.95) AS p95_s, quantile_cont(delay, 0.99) AS p99_s, max(delay) AS max_s
FROM (SELECT fonte, (epoch_us(publish_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM accepted_events)
GROUP BY fonte
