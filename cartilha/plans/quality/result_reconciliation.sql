SELECT co_uf, co_municipio, a AS pc_alfabetizado_aeeb_2025, s AS pc_alfabetizado_metas_2025,
       ROUND_HALF_UP{a - s; 2} AS difference,
       CASE WHEN difference BETWEEN -0.05 AND 0.05 THEN 'agree'
            WHEN difference IS NOT NULL THEN 'differ'
            WHEN a IS NOT NULL THEN 'assessment_only'
            WHEN s IS NOT NULL THEN 'sheet_only' ELSE 'neither' END AS status,
       (a >= meta_2025) <> (s >= meta_2025) AS verdict_changes
FROM (SELECT *, pc_alfabetizado_aeeb_2025 AS a, pc_alfabetizado_metas_2025 AS s
      FROM gold_indicador_municipio)
