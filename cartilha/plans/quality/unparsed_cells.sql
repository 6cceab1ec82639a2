WITH cells AS (
    SELECT 'metas_municipios' AS tabela, coluna, raw_text
    FROM (FROM metas_municipios WHERE string_field_0 <> 'ANO' AND length(string_field_3) > 0)
    UNPIVOT (raw_text FOR coluna IN (
        string_field_1 AS co_uf, string_field_3 AS co_municipio,
        string_field_6 AS pc_alfabetizado_2023, string_field_7 AS pc_alfabetizado_2024,
        string_field_8 AS pc_alfabetizado_2025, string_field_9 AS meta_2024,
        string_field_10 AS meta_2025, string_field_11 AS meta_2026,
        string_field_12 AS meta_2027, string_field_13 AS meta_2028,
        string_field_14 AS meta_2029, string_field_15 AS meta_2030,
        string_field_16 AS co_nivel_alfabetizacao, string_field_17 AS pc_participacao))
    UNION ALL
    SELECT 'metas_ufs', coluna, raw_text
    FROM (FROM metas_ufs WHERE string_field_0 <> 'ANO' AND string_field_1 NOT IN ('', 'CÓDIGO UF'))
    UNPIVOT (raw_text FOR coluna IN (
        string_field_1 AS co_uf, string_field_5 AS pc_alfabetizado_2023,
        string_field_6 AS pc_alfabetizado_2024, string_field_7 AS pc_alfabetizado_2025,
        string_field_8 AS meta_2024, string_field_9 AS meta_2025,
        string_field_10 AS meta_2026, string_field_11 AS meta_2027,
        string_field_12 AS meta_2028, string_field_13 AS meta_2029,
        string_field_14 AS meta_2030))
)
SELECT tabela, coluna, raw_text, count(*) AS n_cells
FROM cells
WHERE if(starts_with(coluna, 'co_'), AS_INTEGER{raw_text}, AS_DOUBLE{replace(raw_text, ',', '.')})
      IS NULL
GROUP BY ALL
