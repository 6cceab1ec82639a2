-- The keyed rows of the delivered municipal sheet, typed in the order of the Silver columns.
SELECT AS_INTEGER{string_field_1}, string_field_2, AS_INTEGER{string_field_3},
       string_field_4, string_field_5,
       AS_DOUBLE{replace(COLUMNS('_([6-9]|1[0-5])$'), ',', '.')},
       AS_INTEGER{string_field_16}, AS_DOUBLE{replace(string_field_17, ',', '.')}
FROM csv_untyped
WHERE string_field_0 <> 'ANO' AND AS_INTEGER{string_field_3} IS NOT NULL
