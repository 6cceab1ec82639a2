SELECT published.co_uf, published.sg_uf, published.co_municipio, published.no_municipio,
       nu_ano_avaliacao, pc_aluno_alfabetizado AS pc_alfabetizado_aeeb_2025, vl_media_lp,
       COLUMNS('^pc_nivel_'), COLUMNS('^pc_alfabetizado_202[34]'),
       pc_alfabetizado_2025 AS pc_alfabetizado_metas_2025,
       COLUMNS('^meta_'), co_nivel_alfabetizacao, pc_participacao,
       ROUND_HALF_UP{pc_alfabetizado_2025 - meta_2025; 2} AS gap_meta_2025,
       pc_alfabetizado_2025 >= meta_2025 AS atingiu_meta_2025,
       ROUND_HALF_UP{pc_alfabetizado_2025 - pc_alfabetizado_2023; 2} AS evolucao_2023_2025,
       context.* EXCLUDE (co_municipio),
       ROUND_HALF_UP{total_mat_fund_ai / if(total_doc_fund_ai > 0, total_doc_fund_ai, NULL); 2}
           AS alunos_por_docente_ai
FROM silver_aeeb_municipio published
LEFT JOIN silver_metas_municipios sheet
       ON sheet.co_municipio = published.co_municipio AND tp_rede = 'MUNICIPAL'
LEFT JOIN census_by_municipality context ON context.co_municipio = published.co_municipio
WHERE published.co_municipio IS NOT NULL AND id_tipo_rede = 3
