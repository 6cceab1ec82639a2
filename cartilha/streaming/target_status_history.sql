WITH kept AS (
    SELECT co_municipio, event_ts, pc_alfabetizado >= meta_2025 AS atingiu
    FROM accepted_events
    WHERE event_type = 'atualizacao_meta'
      AND co_municipio IS NOT NULL AND event_ts IS NOT NULL AND atingiu IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY co_municipio, event_ts ORDER BY publish_ts DESC, message_id DESC)
),
periods AS (
    SELECT co_municipio, atingiu, island, min(event_ts) AS valid_from, count(*) AS n_events
    FROM (SELECT *, row_number() OVER (PARTITION BY co_municipio ORDER BY event_ts)
                  - row_number() OVER (PARTITION BY co_municipio, atingiu ORDER BY event_ts)
                      AS island
          FROM kept)
    GROUP BY ALL
)
SELECT co_municipio, row_number() OVER timeline AS period_no, atingiu, valid_from,
       lead(valid_from) OVER timeline AS valid_to, n_events
FROM periods
WINDOW timeline AS (PARTITION BY co_municipio ORDER BY valid_from)
