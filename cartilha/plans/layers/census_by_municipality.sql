SELECT co_municipio,
       count(DISTINCT co_entidade) AS qtd_escolas,
       count(*) FILTER (tp_dependencia = 3) AS qtd_escolas_municipais,
       count(*) FILTER (tp_dependencia = 2) AS qtd_escolas_estaduais,
       count(*) FILTER (tp_dependencia = 4) AS qtd_escolas_privadas,
       count(*) FILTER (tp_localizacao = 1) AS qtd_escolas_urbanas,
       count(*) FILTER (tp_localizacao = 2) AS qtd_escolas_rurais,
       sum(qt_mat_fund_ai)::BIGINT AS total_mat_fund_ai,
       sum(qt_mat_fund_ai_1 + qt_mat_fund_ai_2)::BIGINT AS total_mat_1_2_ano,
       sum(qt_doc_fund_ai)::BIGINT AS total_doc_fund_ai,
       sum(qt_tur_fund_ai)::BIGINT AS total_tur_fund_ai,
       ROUND_HALF_UP{avg(in_internet); 4} AS pct_escolas_com_internet,
       ROUND_HALF_UP{avg(in_biblioteca); 4} AS pct_escolas_com_biblioteca,
       ROUND_HALF_UP{avg(in_lab_informatica); 4} AS pct_escolas_com_lab_info,
       ROUND_HALF_UP{avg(in_agua_potavel); 4} AS pct_escolas_agua_potavel,
       ROUND_HALF_UP{avg(in_energia_rede_publica); 4} AS pct_escolas_energia
FROM early_primary_schools
GROUP BY ALL
HAVING co_municipio IS NOT NULL
