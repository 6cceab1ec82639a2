SELECT * EXCLUDE (updated_ts),
       ROUND_HALF_UP{pc_alfabetizado_metas_2025 - meta_2025; 2} AS gap_meta_2025,
       pc_alfabetizado_metas_2025 >= meta_2025 AS atingiu_meta_2025, updated_ts
FROM (SELECT co_uf, g.co_municipio,
             coalesce(i.pc_alfabetizado, g.pc_alfabetizado_aeeb_2025) AS pc_alfabetizado_aeeb_2025,
             coalesce(t.pc_alfabetizado, g.pc_alfabetizado_metas_2025)
                 AS pc_alfabetizado_metas_2025,
             coalesce(t.meta_2025, g.meta_2025) AS meta_2025,
             greatest(i.event_ts, t.event_ts) AS updated_ts
      FROM gold_indicador_municipio g
      LEFT JOIN stream_latest_upsert i
             ON i.co_municipio = g.co_municipio AND i.event_type = 'atualizacao_indicador'
      LEFT JOIN stream_latest_upsert t
             ON t.co_municipio = g.co_municipio AND t.event_type = 'atualizacao_meta')
