SELECT facility,
       CASE WHEN part IS NULL THEN 0 WHEN part < 0.25 THEN 1 WHEN part < 0.5 THEN 2
            WHEN part < 0.75 THEN 3 ELSE 4 END AS band,
       count(*) AS n_municipios, avg(pc_alfabetizado_aeeb_2025) AS mean_result,
       count(atingiu_meta_2025) AS n_known, count(*) FILTER (atingiu_meta_2025) AS n_reached,
       sum(coalesce(total_mat_fund_ai, 0))::BIGINT AS total_mat_fund_ai
FROM gold_indicador_municipio
UNPIVOT INCLUDE NULLS (part FOR facility IN (COLUMNS('^pct_escolas_')))
GROUP BY facility, band
