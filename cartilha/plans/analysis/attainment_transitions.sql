SELECT *, 100 * n_municipios / sum(n_municipios) OVER (PARTITION BY co_uf) AS pct_of_state
FROM (SELECT co_uf,
             CASE WHEN pc_alfabetizado_2024 >= meta_2024 THEN 'reached'
                  WHEN pc_alfabetizado_2024 < meta_2024 THEN 'missed'
                  ELSE 'unknown' END AS status_2024,
             CASE WHEN atingiu_meta_2025 THEN 'reached'
                  WHEN NOT atingiu_meta_2025 THEN 'missed' ELSE 'unknown' END AS status_2025,
             count(*) AS n_municipios
      FROM gold_indicador_municipio
      GROUP BY ALL)
