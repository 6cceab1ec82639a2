-- The distinct, complete entries of the answer key.
SELECT DISTINCT * EXCLUDE (ds_habilidade)
FROM aeeb_ts_item
WHERE COLUMNS(* EXCLUDE (ds_habilidade)) IS NOT NULL
