-- The events made from Gold, without their random ids and their times.
SELECT unnest(['atualizacao_indicador', 'atualizacao_meta']) AS event_type,
       co_municipio, sg_uf, no_municipio, 'simulador_streaming' AS fonte,
       unnest([pc_alfabetizado_aeeb_2025, pc_alfabetizado_metas_2025]) AS pc_alfabetizado,
       meta_2025, gap_meta_2025
FROM gold_indicador_municipio
WHERE pc_alfabetizado_aeeb_2025 IS NOT NULL
