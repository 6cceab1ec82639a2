WITH points AS (
    SELECT *, unnest([-2, -1, 0]) AS x, unnest([*COLUMNS('^pc_alfabetizado_')]) AS y
    FROM (SELECT *, row_number() OVER () AS row_no FROM silver_metas_municipios)
    WHERE co_municipio IS NOT NULL AND tp_rede = 'MUNICIPAL'
),
lines AS (
    SELECT row_no, co_uf, co_municipio, meta_2030, pc_alfabetizado_2025, count(y) AS n,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY ALL
)
SELECT co_uf, co_municipio, n::INTEGER AS n_years,
       ROUND_HALF_UP{if(n > 1, slope, NULL); 6} AS trend_per_year,
       ROUND_HALF_UP{if(n > 1, least(greatest(intercept + 5 * slope, 0), 100), NULL); 6}
           AS projected_2030,
       meta_2030, ROUND_HALF_UP{(meta_2030 - pc_alfabetizado_2025) / 5; 6} AS needed_per_year,
       projected_2030 >= meta_2030 AS on_course
FROM lines
