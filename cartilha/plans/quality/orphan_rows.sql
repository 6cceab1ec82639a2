SELECT tabela, co_municipio, count(*) AS n_rows
FROM (SELECT 'metas_municipios' AS tabela, co_municipio
      FROM silver_metas_municipios WHERE tp_rede = 'MUNICIPAL'
      UNION ALL SELECT 'censo_escola', co_municipio FROM silver_censo_escola
      UNION ALL SELECT 'aeeb_ts_aluno', co_municipio FROM aeeb_ts_aluno)
ANTI JOIN (FROM silver_aeeb_municipio WHERE id_tipo_rede = 3) USING (co_municipio)
GROUP BY ALL
