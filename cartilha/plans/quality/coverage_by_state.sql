SELECT co_uf, nome, count(*) AS n_rows, count(joined) AS n_covered,
       100 * n_covered / n_rows AS pct_covered,
       CASE WHEN 100 * n_covered >= 95 * n_rows THEN 'PASS'
            WHEN 100 * n_covered >= 80 * n_rows THEN 'WARN' ELSE 'FAIL' END AS status
FROM (SELECT co_uf, unnest(['cobertura_join_metas', 'cobertura_join_censo']) AS nome,
             unnest([pc_alfabetizado_metas_2025, qtd_escolas]) AS joined
      FROM gold_indicador_municipio)
GROUP BY co_uf, nome
