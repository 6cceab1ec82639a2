SELECT ordem, 'silver' AS camada, tabela, nome,
       if(coalesce(n >= minimum, n = 0), 'PASS', 'FAIL') AS status, n::DOUBLE AS valor
FROM (VALUES
    (1, 'aeeb_municipio', 'volume_minimo', 1000,
        (SELECT count(*) FROM silver_aeeb_municipio)),
    (2, 'aeeb_municipio', 'nulos_em_co_municipio', NULL,
        (SELECT count(*) FROM silver_aeeb_municipio WHERE co_municipio IS NULL)),
    (3, 'aeeb_municipio', 'duplicidade_co_municipio+id_tipo_rede', NULL,
        (SELECT count(*) FROM (SELECT 1 FROM silver_aeeb_municipio
         GROUP BY co_municipio, id_tipo_rede HAVING count(*) > 1))),
    (4, 'aeeb_municipio', 'range_0_100_pc_aluno_alfabetizado', NULL,
        (SELECT count(*) FROM silver_aeeb_municipio
         WHERE pc_aluno_alfabetizado NOT BETWEEN 0 AND 100)),
    (5, 'metas_municipios', 'volume_minimo', 1000,
        (SELECT count(*) FROM silver_metas_municipios)),
    (6, 'metas_municipios', 'nulos_em_co_municipio', NULL,
        (SELECT count(*) FROM silver_metas_municipios WHERE co_municipio IS NULL)),
    (7, 'metas_municipios', 'duplicidade_co_municipio+tp_rede', NULL,
        (SELECT count(*) FROM (SELECT 1 FROM silver_metas_municipios
         GROUP BY co_municipio, tp_rede HAVING count(*) > 1))),
    (8, 'metas_municipios', 'range_0_100_pc_alfabetizado_2025', NULL,
        (SELECT count(*) FROM silver_metas_municipios
         WHERE pc_alfabetizado_2025 NOT BETWEEN 0 AND 100)),
    (9, 'metas_municipios', 'range_0_100_meta_2025', NULL,
        (SELECT count(*) FROM silver_metas_municipios
         WHERE meta_2025 NOT BETWEEN 0 AND 100)),
    (10, 'censo_escola', 'volume_minimo', 10000,
        (SELECT count(*) FROM silver_censo_escola)),
    (11, 'censo_escola', 'nulos_em_co_entidade', NULL,
        (SELECT count(*) FROM silver_censo_escola WHERE co_entidade IS NULL)),
    (12, 'censo_escola', 'duplicidade_co_entidade', NULL,
        (SELECT count(*) FROM (SELECT 1 FROM silver_censo_escola
         GROUP BY co_entidade HAVING count(*) > 1))),
    (13, 'aeeb_estado', 'nulos_em_co_uf', NULL,
        (SELECT count(*) FROM silver_aeeb_estado WHERE co_uf IS NULL)),
    (14, 'metas_ufs', 'nulos_em_co_uf', NULL,
        (SELECT count(*) FROM silver_metas_ufs WHERE co_uf IS NULL))
) AS checks(ordem, tabela, nome, minimum, n)
