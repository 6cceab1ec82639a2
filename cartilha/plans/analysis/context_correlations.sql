SELECT outcome, factor, count(x + y) AS n_pairs,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(x, y) END
           AS correlation
FROM (FROM (FROM gold_indicador_municipio UNION ALL BY NAME SELECT NULL AS co_uf)
      UNPIVOT INCLUDE NULLS (
          y FOR outcome IN (pc_alfabetizado_aeeb_2025, gap_meta_2025, evolucao_2023_2025)))
UNPIVOT INCLUDE NULLS (
    x FOR factor IN (COLUMNS('^(pct_escolas_|alunos_por|total_mat_fund_ai|pc_participacao)')))
GROUP BY outcome, factor
