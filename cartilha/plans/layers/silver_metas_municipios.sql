SELECT AS_INTEGER{string_field_1} AS co_uf, string_field_2 AS sg_uf,
       AS_INTEGER{string_field_3} AS co_municipio, string_field_4 AS no_municipio,
       string_field_5 AS tp_rede,
       AS_DOUBLE{replace(string_field_6, ',', '.')} AS pc_alfabetizado_2023,
       AS_DOUBLE{replace(string_field_7, ',', '.')} AS pc_alfabetizado_2024,
       AS_DOUBLE{replace(string_field_8, ',', '.')} AS pc_alfabetizado_2025,
       AS_DOUBLE{replace(string_field_9, ',', '.')} AS meta_2024,
       AS_DOUBLE{replace(string_field_10, ',', '.')} AS meta_2025,
       AS_DOUBLE{replace(string_field_11, ',', '.')} AS meta_2026,
       AS_DOUBLE{replace(string_field_12, ',', '.')} AS meta_2027,
       AS_DOUBLE{replace(string_field_13, ',', '.')} AS meta_2028,
       AS_DOUBLE{replace(string_field_14, ',', '.')} AS meta_2029,
       AS_DOUBLE{replace(string_field_15, ',', '.')} AS meta_2030,
       AS_INTEGER{string_field_16} AS co_nivel_alfabetizacao,
       AS_DOUBLE{replace(string_field_17, ',', '.')} AS pc_participacao
FROM metas_municipios
WHERE string_field_0 <> 'ANO' AND length(string_field_3) > 0
