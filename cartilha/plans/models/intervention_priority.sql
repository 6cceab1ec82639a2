WITH ranked AS (
    SELECT co_municipio, facility_index,
           rank() OVER (ORDER BY gap_meta_2025) AS gap_rank,
           rank() OVER (ORDER BY evolucao_2023_2025) AS progress_rank,
           rank() OVER (ORDER BY facility_index) AS facility_rank,
           1 - (5 * gap_rank + 3 * progress_rank + 2 * facility_rank - 10) / (10 * count(*) OVER ())
               AS priority_score
    FROM (SELECT *, ROUND_HALF_UP{list_avg([*COLUMNS('^pct_escolas_')]); 5} AS facility_index
          FROM municipality_features
          WHERE COLUMNS('^(gap|evolucao|pct_escolas)_') IS NOT NULL)
)
SELECT *, row_number() OVER (ORDER BY priority_score DESC, co_municipio) AS priority_place
FROM ranked
