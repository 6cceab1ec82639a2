SELECT co_uf, level_no::INTEGER AS level_no, count(*) AS n_municipios,
       sum(shares[level_no + 1] * total_mat_1_2_ano) / sum(total_mat_1_2_ano) AS pct_pupils,
       sum(pct_pupils) OVER (PARTITION BY co_uf ORDER BY level_no) AS pct_at_or_below
FROM (SELECT *, [*COLUMNS('^pc_nivel_')] AS shares, unnest(range(9)) AS level_no
      FROM gold_indicador_municipio)
WHERE total_mat_1_2_ano > 0 AND list_count(shares) = 9
GROUP BY co_uf, level_no
