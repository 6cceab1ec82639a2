SELECT *
FROM (SELECT 'aeeb_municipio' AS tabela, co_municipio, id_tipo_rede::VARCHAR AS rede, coluna, valor
      FROM silver_aeeb_municipio UNPIVOT (valor FOR coluna IN (COLUMNS('^pc_')))
      UNION ALL
      SELECT 'metas_municipios', co_municipio, tp_rede, coluna, valor
      FROM silver_metas_municipios UNPIVOT (valor FOR coluna IN (COLUMNS('^(pc|meta)_'))))
WHERE valor NOT BETWEEN 0 AND 100
