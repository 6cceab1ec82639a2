SELECT message_id, event_type, event_ts, e.co_municipio, pc_alfabetizado, meta_2025,
       pc_alfabetizado >= meta_2025 AS atingiu_meta_2025, c.co_municipio IS NOT NULL AS has_context,
       qtd_escolas, total_mat_1_2_ano, pct_escolas_com_internet, pct_escolas_com_biblioteca
FROM accepted_events e
LEFT JOIN census_by_municipality c ON c.co_municipio = e.co_municipio
