SELECT 'municipio' AS nivel, co_municipio::VARCHAR AS codigo, no_municipio AS nome, sg_uf, co_uf,
       COLUMNS('^pc_alfabetizado_202[34]'), pc_alfabetizado_metas_2025 AS pc_alfabetizado_2025,
       COLUMNS('^meta_20(24|25|26|30)'), COLUMNS('^(gap|atingiu|evolucao)_'),
       pc_participacao, co_nivel_alfabetizacao
FROM gold_indicador_municipio
WHERE meta_2025 IS NOT NULL
UNION ALL
SELECT 'uf', co_uf::VARCHAR, no_uf, sg_uf, co_uf,
       COLUMNS('^pc_alfabetizado_'), COLUMNS('^meta_20(24|25|26|30)'),
       ROUND_HALF_UP{pc_alfabetizado_2025 - meta_2025; 2},
       pc_alfabetizado_2025 >= meta_2025,
       ROUND_HALF_UP{pc_alfabetizado_2025 - pc_alfabetizado_2023; 2},
       NULL, AS_INTEGER{ds_nivel_alfabetizacao}
FROM silver_metas_ufs
WHERE tp_rede IS NOT NULL
