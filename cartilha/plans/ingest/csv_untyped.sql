SELECT fields[1] AS string_field_0, fields[2] AS string_field_1, fields[3] AS string_field_2,
       fields[4] AS string_field_3, fields[5] AS string_field_4, fields[6] AS string_field_5,
       fields[7] AS string_field_6, fields[8] AS string_field_7, fields[9] AS string_field_8,
       fields[10] AS string_field_9, fields[11] AS string_field_10, fields[12] AS string_field_11,
       fields[13] AS string_field_12, fields[14] AS string_field_13, fields[15] AS string_field_14,
       fields[16] AS string_field_15, fields[17] AS string_field_16, fields[18] AS string_field_17
FROM loadable_lines
WHERE table_name = 'metas_municipios' AND NOT is_header
