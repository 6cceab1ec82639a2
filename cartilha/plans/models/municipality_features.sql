SELECT *
FROM (SELECT DISTINCT co_municipio, co_uf, COLUMNS('^pct_escolas_'),
             qtd_escolas_rurais / nullif(qtd_escolas_rurais + qtd_escolas_urbanas, 0)
                 AS share_rural,
             alunos_por_docente_ai,
             CASE WHEN total_mat_fund_ai >= 0 THEN ln(1 + total_mat_fund_ai) END AS log_enrolment,
             pc_alfabetizado_2023, pc_alfabetizado_2024, meta_2025, pc_alfabetizado_aeeb_2025,
             gap_meta_2025, evolucao_2023_2025, NOT atingiu_meta_2025 AS missed_target
      FROM gold_indicador_municipio
      WHERE nu_ano_avaliacao = 2025)
QUALIFY count(*) OVER (PARTITION BY co_municipio) = 1
