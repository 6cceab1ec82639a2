SELECT table_name, column_name,
       count(*) FILTER (coalesce(whole_row ->> column_name, '') = '') AS n_missing,
       count(*) AS n_rows
FROM (
    SELECT 'aeeb_ts_aluno', to_json(t) FROM aeeb_ts_aluno t
    UNION ALL SELECT 'aeeb_ts_item', to_json(t) FROM aeeb_ts_item t
    UNION ALL SELECT 'aeeb_ts_municipio', to_json(t) FROM aeeb_ts_municipio t
    UNION ALL SELECT 'aeeb_ts_estado', to_json(t) FROM aeeb_ts_estado t
    UNION ALL SELECT 'censo_escola', to_json(t) FROM censo_escola t
    UNION ALL SELECT 'metas_municipios', to_json(t) FROM metas_municipios t
    UNION ALL SELECT 'metas_ufs', to_json(t) FROM metas_ufs t
) AS everything(table_name, whole_row), unnest(json_keys(whole_row)) AS names(column_name)
GROUP BY ALL
HAVING n_missing > 0
