SELECT published.co_uf, sg_uf, no_uf, nu_ano_avaliacao,
       pc_aluno_alfabetizado AS pc_alfabetizado_aeeb_2025, vl_media_lp,
       COLUMNS('^pc_nivel_'), COLUMNS('^pc_alfabetizado_202[34]'),
       pc_alfabetizado_2025 AS pc_alfabetizado_metas_2025,
       COLUMNS('^meta_'), ds_nivel_alfabetizacao,
       ROUND_HALF_UP{pc_alfabetizado_2025 - meta_2025; 2} AS gap_meta_2025,
       pc_alfabetizado_2025 >= meta_2025 AS atingiu_meta_2025,
       ROUND_HALF_UP{pc_alfabetizado_2025 - pc_alfabetizado_2023; 2} AS evolucao_2023_2025,
       context.* EXCLUDE (co_uf), attainment.* EXCLUDE (co_uf)
FROM silver_aeeb_estado published
LEFT JOIN state_targets_merge sheet ON sheet.co_uf = published.co_uf
LEFT JOIN census_by_state context ON context.co_uf = published.co_uf
LEFT JOIN attainment_rollup attainment ON attainment.co_uf = published.co_uf
WHERE id_tipo_rede = 5
