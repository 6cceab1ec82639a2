SELECT co_municipio, nu_ano_avaliacao,
       avg(pc_aluno_alfabetizado) FILTER (id_tipo_rede = 2) AS result_state,
       avg(pc_aluno_alfabetizado) FILTER (id_tipo_rede = 3) AS result_municipal,
       avg(pc_aluno_alfabetizado) FILTER (id_tipo_rede = 5) AS result_public,
       ROUND_HALF_UP{result_municipal - result_state; 6} AS municipal_minus_state,
       ['state', 'tie', 'municipal'][sign(municipal_minus_state) + 2] AS leader
FROM silver_aeeb_municipio
WHERE co_municipio IS NOT NULL AND id_tipo_rede IN (2, 3, 5)
GROUP BY co_municipio, nu_ano_avaliacao
