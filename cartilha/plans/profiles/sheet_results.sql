-- Each known 2025 result, beside the extremes, count and deviation of them all.
SELECT sg_uf, pc_alfabetizado_2025 AS v, min(v) OVER () AS lo, max(v) OVER () AS hi,
       count(*) OVER () AS n, stddev_samp(v) OVER () AS sd
FROM silver_metas_municipios
WHERE v IS NOT NULL
