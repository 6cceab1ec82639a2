SELECT co_uf, if(evolucao_2023_2025 > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY co_uf, direction
                          ORDER BY abs(evolucao_2023_2025) DESC, co_municipio)::INTEGER AS place,
       co_municipio, evolucao_2023_2025
FROM (SELECT DISTINCT co_uf, co_municipio, evolucao_2023_2025 FROM gold_indicador_municipio)
WHERE co_uf IS NOT NULL AND evolucao_2023_2025 <> 0
QUALIFY place <= 10
