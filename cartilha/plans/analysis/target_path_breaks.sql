SELECT co_uf, co_municipio, ano::INTEGER AS ano, meta,
       lag(meta IGNORE NULLS) OVER path AS meta_anterior,
       lead(meta IGNORE NULLS) OVER path AS meta_seguinte,
       CASE WHEN meta < meta_anterior THEN 'falls'
            WHEN meta IS NULL AND meta_anterior + meta_seguinte IS NOT NULL THEN 'missing'
       END AS flaw
FROM (SELECT *, unnest(generate_series(2024, 2030)) AS ano, unnest([*COLUMNS('^meta_')]) AS meta
      FROM (SELECT *, row_number() OVER () AS row_no FROM silver_metas_municipios))
WHERE co_municipio IS NOT NULL AND tp_rede = 'MUNICIPAL'
WINDOW path AS (PARTITION BY row_no ORDER BY ano)
QUALIFY flaw IS NOT NULL
