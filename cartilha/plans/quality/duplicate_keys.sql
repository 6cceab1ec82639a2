SELECT tabela, codigo, rede, count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
FROM (SELECT 'aeeb_municipio', co_municipio, id_tipo_rede::VARCHAR, to_json(t)
      FROM silver_aeeb_municipio t
      UNION ALL
      SELECT 'metas_municipios', co_municipio, tp_rede, to_json(t) FROM silver_metas_municipios t
      UNION ALL
      SELECT 'censo_escola', co_entidade, NULL, to_json(t) FROM silver_censo_escola t
) AS keyed(tabela, codigo, rede, whole_row)
GROUP BY ALL
HAVING n_rows > 1
