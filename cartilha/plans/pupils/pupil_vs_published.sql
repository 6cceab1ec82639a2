WITH stated AS (
    SELECT nu_ano_avaliacao, co_municipio, id_tipo_rede, avg(pc_aluno_alfabetizado) AS published,
           count(*) AS n_stated
    FROM silver_aeeb_municipio
    WHERE nu_ano_avaliacao IS NOT NULL AND co_municipio IS NOT NULL AND id_tipo_rede IS NOT NULL
    GROUP BY ALL
)
SELECT nu_ano_avaliacao, co_municipio, id_tipo_rede,
       CASE WHEN n_stated > 0 AND n_pupils > 0 THEN 'both'
            WHEN n_stated > 0 THEN 'published_only' ELSE 'pupils_only' END AS found_in,
       coalesce(n_scored, 0) AS n_scored, published, pc_aluno_alfabetizado AS recomputed,
       ROUND_HALF_UP{recomputed - published; 6} AS difference
FROM stated FULL JOIN pupil_indicator USING (nu_ano_avaliacao, co_municipio, id_tipo_rede)
