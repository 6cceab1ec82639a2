WITH sat AS (
    SELECT co_municipio, count(*) AS listed, count(*) FILTER (in_presenca_lp = 1) AS present
    FROM silver_aeeb_aluno
    WHERE nu_ano_avaliacao = 2025 AND tp_dependencia = 3
    GROUP BY ALL
),
enrolment AS (
    SELECT co_municipio, sum(largest)::BIGINT AS enrolled
    FROM (SELECT co_municipio, co_entidade, max(qt_mat_fund_ai_2) AS largest
          FROM silver_censo_escola
          WHERE nu_ano_censo = 2024 AND tp_dependencia = 3
          GROUP BY ALL)
    GROUP BY co_municipio
)
SELECT co_municipio, ifnull(listed, 0) AS n_listed, ifnull(present, 0) AS n_present,
       ifnull(enrolled, 0) AS n_enrolled, 100 * present / listed AS pct_present,
       if(enrolled > 0, 100 * n_present / enrolled, NULL) AS pct_of_enrolled
FROM sat FULL JOIN enrolment USING (co_municipio)
WHERE co_municipio IS NOT NULL
