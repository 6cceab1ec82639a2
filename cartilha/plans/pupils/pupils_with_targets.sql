-- The scored municipal pupils of 2025, with the target on which the sheet agrees.
SELECT *
FROM weighted_pupils
LEFT JOIN (SELECT co_municipio, min(meta_2025) AS meta_2025
           FROM silver_metas_municipios sheet
           WHERE tp_rede = 'MUNICIPAL'
           GROUP BY co_municipio
           HAVING count(DISTINCT sheet.meta_2025) = 1) USING (co_municipio)
WHERE nu_ano_avaliacao = 2025 AND scored AND tp_dependencia = 3 AND co_municipio IS NOT NULL
