SELECT ordem, nome,
       CASE WHEN coalesce(n >= minimum, n = 0) THEN 'PASS'
            WHEN ordem = 7 AND n >= 80 THEN 'WARN' ELSE 'FAIL' END AS status,
       n::DOUBLE AS valor
FROM (VALUES
    (1, 'volume_minimo', 10000, (SELECT count(*) FROM aeeb_ts_aluno)),
    (2, 'nulos_em_id_aluno', NULL, (SELECT count(*) - count(id_aluno) FROM aeeb_ts_aluno)),
    (3, 'nulos_em_co_municipio', NULL, (SELECT count(*) - count(co_municipio) FROM aeeb_ts_aluno)),
    (4, 'duplicidade_nu_ano_avaliacao+id_aluno', NULL,
        (SELECT count(*) FROM (SELECT 1 FROM aeeb_ts_aluno
         GROUP BY nu_ano_avaliacao, id_aluno HAVING count(*) > 1))),
    (5, 'range_0_1_in_alfabetizado', NULL,
        (SELECT count(*) FROM aeeb_ts_aluno WHERE in_alfabetizado NOT IN (0, 1))),
    (6, 'integridade_aluno_em_censo', NULL,
        (SELECT count(*) FROM aeeb_ts_aluno ANTI JOIN censo_escola USING (co_entidade))),
    (7, 'cobertura_proficiencia', 95,
        (SELECT 100 * count(vl_proficiencia_lp) / greatest(count(*), 1) FROM aeeb_ts_aluno))
) AS checks(ordem, nome, minimum, n)
