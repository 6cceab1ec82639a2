WITH ordered AS (SELECT co_uf, tp_rede, * EXCLUDE (co_uf, tp_rede) FROM silver_metas_ufs),
spare AS (
    SELECT *
    FROM ordered
    WHERE co_uf IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY co_uf
        ORDER BY tp_rede NULLS FIRST, sg_uf NULLS FIRST, no_uf NULLS FIRST,
                 pc_alfabetizado_2023 NULLS FIRST, pc_alfabetizado_2024 NULLS FIRST,
                 pc_alfabetizado_2025 NULLS FIRST, meta_2024 NULLS FIRST, meta_2025 NULLS FIRST,
                 meta_2026 NULLS FIRST, meta_2027 NULLS FIRST, meta_2028 NULLS FIRST,
                 meta_2029 NULLS FIRST, meta_2030 NULLS FIRST, ds_nivel_alfabetizacao NULLS FIRST)
)
SELECT spare.co_uf,
       ifnull(own.no_uf, spare.no_uf) AS no_uf,
       ifnull(own.pc_alfabetizado_2023, spare.pc_alfabetizado_2023) AS pc_alfabetizado_2023,
       ifnull(own.pc_alfabetizado_2024, spare.pc_alfabetizado_2024) AS pc_alfabetizado_2024,
       ifnull(own.pc_alfabetizado_2025, spare.pc_alfabetizado_2025) AS pc_alfabetizado_2025,
       ifnull(own.meta_2024, spare.meta_2024) AS meta_2024,
       ifnull(own.meta_2025, spare.meta_2025) AS meta_2025,
       ifnull(own.meta_2026, spare.meta_2026) AS meta_2026,
       ifnull(own.meta_2027, spare.meta_2027) AS meta_2027,
       ifnull(own.meta_2028, spare.meta_2028) AS meta_2028,
       ifnull(own.meta_2029, spare.meta_2029) AS meta_2029,
       ifnull(own.meta_2030, spare.meta_2030) AS meta_2030,
       ifnull(own.ds_nivel_alfabetizacao, spare.ds_nivel_alfabetizacao) AS ds_nivel_alfabetizacao
FROM spare
LEFT JOIN ordered own
       ON own.co_uf = spare.co_uf AND regexp_matches(upper(own.tp_rede), '(?s)P.*BLICA')
