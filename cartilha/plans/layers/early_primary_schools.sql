-- The census rows behind school context, with null counts and flags as 0.
SELECT co_uf, co_municipio, co_entidade, tp_dependencia, tp_localizacao,
       coalesce(COLUMNS('^(qt|in)_.*'), 0) AS '\0'
FROM silver_censo_escola
WHERE in_fund_ai = 1 OR qt_mat_fund_ai > 0
