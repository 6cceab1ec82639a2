SELECT co_uf, count(*) AS n_pupils, count(DISTINCT co_municipio) AS n_municipalities,
       count(DISTINCT (co_municipio, co_entidade)) AS n_schools,
       ROUND_HALF_UP{avg(pow(score - state, 2)); 6} AS var_total,
       ROUND_HALF_UP{avg(pow(municipality - state, 2)); 6} AS var_between_municipalities,
       ROUND_HALF_UP{avg(pow(school - municipality, 2)); 6} AS var_between_schools,
       ROUND_HALF_UP{avg(pow(score - school, 2)); 6} AS var_within_schools
FROM (SELECT *, vl_proficiencia_lp AS score,
             avg(score) OVER (PARTITION BY co_uf) AS state,
             avg(score) OVER (PARTITION BY co_uf, co_municipio) AS municipality,
             avg(score) OVER (PARTITION BY co_uf, co_municipio, co_entidade) AS school
      FROM silver_aeeb_aluno
      WHERE nu_ano_avaliacao = 2025 AND scored AND COLUMNS('^co_') IS NOT NULL)
GROUP BY co_uf
