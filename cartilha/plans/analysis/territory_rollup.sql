SELECT CASE grouping(co_regiao, co_uf) WHEN 0 THEN 'uf' WHEN 1 THEN 'regiao' ELSE 'pais' END
           AS nivel,
       co_regiao, co_uf, count(*) AS n_municipios, count(*) FILTER (atingiu_meta_2025) AS n_reached,
       coalesce(sum(total_mat_1_2_ano), 0)::BIGINT AS pupils,
       coalesce(sum(total_mat_1_2_ano) FILTER (NOT atingiu_meta_2025), 0)::BIGINT
           AS pupils_below_target,
       avg(pc_alfabetizado_aeeb_2025) AS mean_result,
       weighted_avg(pc_alfabetizado_aeeb_2025, if(total_mat_1_2_ano > 0, total_mat_1_2_ano, NULL))
           AS weighted_result
FROM gold_indicador_municipio
LEFT JOIN (SELECT co_uf, min(co_regiao) AS co_regiao FROM silver_censo_escola GROUP BY co_uf)
    USING (co_uf)
GROUP BY ROLLUP (co_regiao, co_uf)
