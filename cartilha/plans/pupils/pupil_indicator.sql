SELECT nu_ano_avaliacao, co_municipio, network::BIGINT AS id_tipo_rede,
       count(*) AS n_pupils, count(w) AS n_scored,
       100 * sum(w * in_alfabetizado) / sum(w) AS pc_aluno_alfabetizado,
       sum(w * vl_proficiencia_lp) / sum(w) AS vl_media_lp
FROM weighted_pupils
JOIN (VALUES (2, 2), (3, 3), (1, 5), (2, 5), (3, 5)) AS networks(tp_dependencia, network)
    USING (tp_dependencia)
WHERE co_municipio IS NOT NULL
GROUP BY ALL
