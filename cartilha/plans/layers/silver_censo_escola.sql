SELECT * RENAME (in_laboratorio_informatica AS in_lab_informatica, in_inf AS in_infantil)
FROM (SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(in_recurso|vl_area|ds_)'))
      FROM censo_escola)
WHERE co_entidade IS NOT NULL
