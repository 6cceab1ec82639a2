SELECT sg_uf, count(pc_alfabetizado_2025) AS n_values, median(pc_alfabetizado_2025) AS median_value,
       row_number() OVER (ORDER BY round(median_value, 9) NULLS LAST, sg_uf)::INTEGER
           AS sort_position
FROM silver_metas_municipios
WHERE sg_uf IS NOT NULL
GROUP BY sg_uf
