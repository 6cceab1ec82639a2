SELECT co_uf,
       count(DISTINCT co_entidade) AS qtd_escolas,
       count(*) FILTER (tp_dependencia = 3) AS qtd_escolas_municipais,
       sum(qt_mat_fund_ai)::BIGINT AS total_mat_fund_ai,
       sum(qt_doc_fund_ai)::BIGINT AS total_doc_fund_ai,
       ROUND_HALF_UP{avg(in_internet); 4} AS pct_escolas_com_internet,
       ROUND_HALF_UP{avg(in_biblioteca); 4} AS pct_escolas_com_biblioteca
FROM early_primary_schools
GROUP BY ALL
HAVING co_uf IS NOT NULL
