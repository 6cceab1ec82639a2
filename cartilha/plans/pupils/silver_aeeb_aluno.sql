SELECT nu_ano_avaliacao, id_aluno, co_uf, co_municipio, co_entidade, tp_dependencia, in_presenca_lp,
       vl_peso_aluno_lp, vl_proficiencia_lp, in_alfabetizado,
       (in_presenca_lp = 1 AND vl_peso_aluno_lp > 0 AND vl_proficiencia_lp IS NOT NULL
        AND in_alfabetizado IN (0, 1)) IS TRUE AS scored
FROM aeeb_ts_aluno
WHERE nu_ano_avaliacao IS NOT NULL AND id_aluno IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY nu_ano_avaliacao, id_aluno
    ORDER BY vl_proficiencia_lp DESC, co_uf, co_municipio, co_entidade, tp_dependencia,
             in_presenca_lp, vl_peso_aluno_lp, in_alfabetizado)
