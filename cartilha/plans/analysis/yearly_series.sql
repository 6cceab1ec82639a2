SELECT co_uf, co_municipio, ano::INTEGER AS ano,
       results[ano - 2021] AS resultado, targets[ano - 2022] AS meta,
       ROUND_HALF_UP{resultado - meta; 2} AS gap, resultado >= meta AS atingiu,
       ROUND_HALF_UP{resultado - results[ano - 2022]; 2} AS variacao
FROM (SELECT co_uf, co_municipio, unnest(generate_series(2023, 2030)) AS ano,
             [NULL, *COLUMNS('^pc_alfabetizado_')] AS results, [NULL, *COLUMNS('^meta_')] AS targets
      FROM silver_metas_municipios
      WHERE co_municipio IS NOT NULL AND tp_rede = 'MUNICIPAL')
