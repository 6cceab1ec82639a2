SELECT tabela, n_bronze, n_bronze - n_silver AS n_dropped, n_silver, n_no_key, n_selected,
       n_silver - n_no_key - n_selected AS n_other
FROM (
    SELECT 'aeeb_municipio', (SELECT count(*) FROM aeeb_ts_municipio), count(*),
           count(*) - count(co_municipio), count(co_municipio) FILTER (id_tipo_rede = 3)
    FROM silver_aeeb_municipio
    UNION ALL
    SELECT 'aeeb_estado', (SELECT count(*) FROM aeeb_ts_estado), count(*),
           count(*) - count(co_uf), count(co_uf) FILTER (id_tipo_rede = 5)
    FROM silver_aeeb_estado
    UNION ALL
    SELECT 'censo_escola', (SELECT count(*) FROM censo_escola), count(*),
           count(*) - count(co_municipio),
           count(co_municipio) FILTER (in_fund_ai = 1 OR qt_mat_fund_ai > 0)
    FROM silver_censo_escola
    UNION ALL
    SELECT 'metas_municipios', (SELECT count(*) FROM metas_municipios), count(*),
           count(*) - count(co_municipio), count(co_municipio) FILTER (tp_rede = 'MUNICIPAL')
    FROM silver_metas_municipios
    UNION ALL
    SELECT 'metas_ufs', (SELECT count(*) FROM metas_ufs), count(*),
           count(*) - count(co_uf), count(co_uf) FILTER (tp_rede IS NOT NULL)
    FROM silver_metas_ufs
) AS counts(tabela, n_bronze, n_silver, n_no_key, n_selected)
