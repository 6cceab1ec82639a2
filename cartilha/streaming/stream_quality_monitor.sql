SELECT (publish_ts AT TIME ZONE 'UTC')::DATE AS publish_day,
       count(*) AS n_deliveries, count(reason) AS n_rejected,
       count(sound) FILTER (co_municipio IS NULL) AS n_null_key,
       count(sound) FILTER (pc_alfabetizado NOT BETWEEN 0 AND 100
           OR meta_2025 NOT BETWEEN 0 AND 100)
           AS n_out_of_range,
       count(sound) FILTER (event_type = 'atualizacao_meta'
                            AND abs(pc_alfabetizado - meta_2025 - gap_meta_2025) > 0.05)
                                AS n_bad_gap,
       count(sound) FILTER (event_ts IS NULL) AS n_no_time,
       count(sound) FILTER (publish_ts > event_ts + INTERVAL 1 HOUR) AS n_late
FROM (SELECT *, if(reason IS NULL, 1, NULL) AS sound FROM parsed_messages)
GROUP BY ALL
