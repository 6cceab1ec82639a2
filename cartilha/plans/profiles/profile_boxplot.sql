WITH fenced AS (
    SELECT sg_uf, v,
           quantile_cont(v, 0.25) OVER (PARTITION BY sg_uf) AS q1,
           quantile_cont(v, 0.75) OVER (PARTITION BY sg_uf) AS q3,
           q1 - 1.5 * (q3 - q1) - v > 1e-9 AS low,
           v - (q3 + 1.5 * (q3 - q1)) > 1e-9 AS high
    FROM sheet_results
)
SELECT sg_uf, sort_position, n_values, q1, median_value, q3,
       min(v) FILTER (NOT low) AS whisker_low, max(v) FILTER (NOT high) AS whisker_high,
       count(*) FILTER (low) AS n_outliers_low, count(*) FILTER (high) AS n_outliers_high
FROM fenced JOIN groups_by_median USING (sg_uf)
GROUP BY ALL
