SELECT ordem, 'gold' AS camada, tabela, nome,
       CASE WHEN coalesce(n >= minimum, n = 0) THEN 'PASS'
            WHEN nome LIKE 'cobertura%' AND n >= 80 THEN 'WARN' ELSE 'FAIL' END AS status,
       round_even(round(n * 100, 9), 0) / 100 AS valor
FROM (VALUES
    (15, 'indicador_municipio', 'volume_minimo', 1000,
        (SELECT count(*) FROM gold_indicador_municipio)),
    (16, 'metas_vs_resultados', 'volume_minimo', 1000,
        (SELECT count(*) FROM gold_metas_vs_resultados)),
    (17, 'indicador_uf', 'volume_minimo', 20,
        (SELECT count(*) FROM gold_indicador_uf)),
    (18, 'indicador_municipio', 'nulos_em_co_municipio', NULL,
        (SELECT count(*) FROM gold_indicador_municipio WHERE co_municipio IS NULL)),
    (19, 'indicador_municipio', 'duplicidade_co_municipio', NULL,
        (SELECT count(*) FROM (SELECT 1 FROM gold_indicador_municipio
         GROUP BY co_municipio HAVING count(*) > 1))),
    (20, 'indicador_uf', 'nulos_em_co_uf', NULL,
        (SELECT count(*) FROM gold_indicador_uf WHERE co_uf IS NULL)),
    (21, 'indicador_uf', 'duplicidade_co_uf', NULL,
        (SELECT count(*) FROM (SELECT 1 FROM gold_indicador_uf
         GROUP BY co_uf HAVING count(*) > 1))),
    (22, 'indicador_municipio', 'range_0_100_pc_alfabetizado_aeeb_2025', NULL,
        (SELECT count(*) FROM gold_indicador_municipio
         WHERE pc_alfabetizado_aeeb_2025 NOT BETWEEN 0 AND 100)),
    (23, 'indicador_municipio', 'range_0_100_pc_alfabetizado_metas_2025', NULL,
        (SELECT count(*) FROM gold_indicador_municipio
         WHERE pc_alfabetizado_metas_2025 NOT BETWEEN 0 AND 100)),
    (24, 'indicador_municipio', 'cobertura_join_metas', 95,
        (SELECT 100 * count(pc_alfabetizado_metas_2025) / greatest(count(*), 1)
         FROM gold_indicador_municipio)),
    (25, 'indicador_municipio', 'cobertura_join_censo', 95,
        (SELECT 100 * count(qtd_escolas) / greatest(count(*), 1) FROM gold_indicador_municipio)),
    (26, 'indicador_municipio', 'integridade_gold_em_aeeb_silver', NULL,
        (SELECT count(*) FROM gold_indicador_municipio
         ANTI JOIN (FROM silver_aeeb_municipio WHERE id_tipo_rede = 3) USING (co_municipio))),
    (27, 'indicador_municipio', 'consistencia_calculo_gap_meta_2025', NULL,
        (SELECT count(*) FROM gold_indicador_municipio
         WHERE abs(pc_alfabetizado_metas_2025 - meta_2025 - gap_meta_2025) > 0.05))
) AS checks(ordem, tabela, nome, minimum, n)
