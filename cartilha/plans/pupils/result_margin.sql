WITH networks AS (
    SELECT co_municipio, meta_2025, count(*) AS n_scored, sum(w) * sum(w) / sum(w * w) AS n,
           sum(w * in_alfabetizado) / sum(w) AS p, 1.959963984540054::DOUBLE AS z,
           z * sqrt(z * z + 4 * n * p * (1 - p)) AS root
    FROM pupils_with_targets
    GROUP BY co_municipio, meta_2025
)
SELECT co_municipio, n_scored, n AS n_effective, 100 * p AS pc_alfabetizado,
       round(50 * (2 * n * p + z * z - root) / (n + z * z), 6) AS pc_low,
       round(50 * (2 * n * p + z * z + root) / (n + z * z), 6) AS pc_high,
       meta_2025,
       CASE WHEN meta_2025 <= pc_low THEN 'reached' WHEN meta_2025 <= pc_high THEN 'too_close'
            WHEN meta_2025 > pc_high THEN 'missed' END AS verdict
FROM networks
