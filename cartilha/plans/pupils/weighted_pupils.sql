-- The pupils with a weight w that is null unless they count in indicators.
SELECT *, if(scored, vl_peso_aluno_lp, NULL) AS w FROM silver_aeeb_aluno
