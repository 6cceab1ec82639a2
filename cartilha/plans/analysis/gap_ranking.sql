SELECT co_uf, co_municipio, no_municipio, gap_meta_2025,
       rank() OVER (ORDER BY gap_meta_2025) AS national_rank,
       rank() OVER (PARTITION BY co_uf ORDER BY gap_meta_2025) AS state_rank,
       percent_rank() OVER (ORDER BY gap_meta_2025) AS national_fraction
FROM gold_indicador_municipio
WHERE gap_meta_2025 IS NOT NULL
