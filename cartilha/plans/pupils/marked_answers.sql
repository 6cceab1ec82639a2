-- One row per answer given, with its mark.
SELECT examinee, co_uf, co_item, vl_proficiencia_lp AS score, answers[nu_posicao] AS answer,
       (answer = tx_gabarito)::INTEGER AS correct
FROM (SELECT *, unnest([co_bloco_1, co_bloco_2]) AS co_bloco,
             unnest([tx_resposta_bloco_1, tx_resposta_bloco_2]) AS answers
      FROM (SELECT *, row_number() OVER () AS examinee FROM aeeb_ts_aluno))
JOIN answer_key USING (nu_ano_avaliacao, co_bloco)
WHERE nu_posicao BETWEEN 1 AND length(answers)
