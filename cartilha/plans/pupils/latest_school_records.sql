-- Each school's most recent census record.
SELECT co_entidade, co_municipio, tp_dependencia, tp_localizacao, in_internet, in_biblioteca,
       qt_mat_fund_ai, qt_doc_fund_ai
FROM silver_censo_escola
QUALIFY 1 = row_number() OVER (
    PARTITION BY co_entidade
    ORDER BY nu_ano_censo DESC, co_municipio, tp_dependencia, tp_localizacao, in_internet,
             in_biblioteca, qt_mat_fund_ai, qt_doc_fund_ai)
