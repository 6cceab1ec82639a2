WITH standing AS (
    SELECT *, sum(w) OVER network AS whole, sum(w * in_alfabetizado) OVER network AS literate,
           coalesce(sum(w * (1 - in_alfabetizado)) OVER (
               network ORDER BY vl_proficiencia_lp DESC
               GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
    FROM pupils_with_targets
    WINDOW network AS (PARTITION BY co_municipio)
)
SELECT co_municipio, any_value(100 * literate / whole) AS pc_alfabetizado, meta_2025,
       count(*) AS n_pupils_needed, min(vl_proficiencia_lp) AS lowest_score
FROM standing
WHERE in_alfabetizado = 0 AND meta_2025 <= 100
  AND 100 * (literate + ahead) / whole < meta_2025 - 1e-9
GROUP BY co_municipio, meta_2025
