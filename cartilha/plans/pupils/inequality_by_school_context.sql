WITH pupils AS (
    SELECT *, 100 * sum(w * in_alfabetizado) OVER state / sum(w) OVER state AS state_result
    FROM weighted_pupils
    WHERE nu_ano_avaliacao = 2025 AND scored
    WINDOW state AS (PARTITION BY co_uf)
)
SELECT co_uf, factor, factor_value, count(*) AS n_pupils,
       100 * sum(w * in_alfabetizado) / sum(w) AS pc_alfabetizado,
       sum(w * vl_proficiencia_lp) / sum(w) AS vl_media_lp,
       ROUND_HALF_UP{pc_alfabetizado - any_value(state_result); 6} AS gap_to_state
FROM (SELECT pupils.*, unnest(['tp_localizacao', 'in_internet', 'in_biblioteca']) AS factor,
             unnest([tp_localizacao, in_internet, in_biblioteca]) AS factor_value
      FROM pupils LEFT JOIN latest_school_records USING (co_entidade))
GROUP BY co_uf, factor, factor_value
