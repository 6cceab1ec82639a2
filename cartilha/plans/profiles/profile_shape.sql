SELECT table_name, n_rows, len(names)::INTEGER AS n_columns,
       array_to_string(names, ',') AS column_names
FROM (
    SELECT 'aeeb_ts_aluno', (SELECT count(*) FROM aeeb_ts_aluno), list(column_name)
    FROM (DESCRIBE aeeb_ts_aluno)
    UNION ALL
    SELECT 'aeeb_ts_item', (SELECT count(*) FROM aeeb_ts_item), list(column_name)
    FROM (DESCRIBE aeeb_ts_item)
    UNION ALL
    SELECT 'aeeb_ts_municipio', (SELECT count(*) FROM aeeb_ts_municipio), list(column_name)
    FROM (DESCRIBE aeeb_ts_municipio)
    UNION ALL
    SELECT 'aeeb_ts_estado', (SELECT count(*) FROM aeeb_ts_estado), list(column_name)
    FROM (DESCRIBE aeeb_ts_estado)
    UNION ALL
    SELECT 'censo_escola', (SELECT count(*) FROM censo_escola), list(column_name)
    FROM (DESCRIBE censo_escola)
    UNION ALL
    SELECT 'metas_municipios', (SELECT count(*) FROM metas_municipios), list(column_name)
    FROM (DESCRIBE metas_municipios)
    UNION ALL
    SELECT 'metas_ufs', (SELECT count(*) FROM metas_ufs), list(column_name)
    FROM (DESCRIBE metas_ufs)
) AS shapes(table_name, n_rows, names)
