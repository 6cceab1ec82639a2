SELECT co_uf,
       count(*) AS qtd_municipios,
       count(*) FILTER (atingiu_meta_2025) AS qtd_municipios_atingiram_meta,
       ROUND_HALF_UP{100 * qtd_municipios_atingiram_meta / count(*); 2}
           AS pct_municipios_atingiram_meta,
       ROUND_HALF_UP{favg(pc_alfabetizado_aeeb_2025); 2} AS media_pc_alfabetizado_mun,
       ROUND_HALF_UP{favg(gap_meta_2025); 2} AS media_gap_meta
FROM gold_indicador_municipio
GROUP BY co_uf
