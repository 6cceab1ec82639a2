SELECT nu_ano_avaliacao, co_uf, id_tipo_rede, state_result, coalesce(n, 0) AS n_results,
       coalesce(n_given - n, 0) AS n_impossible, lowest_result, mean_result, highest_result,
       state_result BETWEEN lowest_result - 0.05 AND highest_result + 0.05 AS is_plausible
FROM (SELECT nu_ano_avaliacao, co_uf, id_tipo_rede, avg(pc_aluno_alfabetizado) AS state_result
      FROM silver_aeeb_estado
      GROUP BY ALL)
FULL JOIN (SELECT nu_ano_avaliacao, co_uf, id_tipo_rede, count(pc_aluno_alfabetizado) AS n_given,
                  count(possible) AS n, min(possible) AS lowest_result,
                  avg(possible) AS mean_result, max(possible) AS highest_result
           FROM (SELECT *, CASE WHEN pc_aluno_alfabetizado BETWEEN 0 AND 100
                                THEN pc_aluno_alfabetizado END AS possible
                 FROM silver_aeeb_municipio)
           GROUP BY ALL) USING (nu_ano_avaliacao, co_uf, id_tipo_rede)
WHERE nu_ano_avaliacao IS NOT NULL AND co_uf IS NOT NULL AND id_tipo_rede IS NOT NULL
