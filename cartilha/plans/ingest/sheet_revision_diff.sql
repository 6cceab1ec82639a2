WITH sets AS (
    SELECT origem, co_municipio, tp_rede, count(*) AS n,
           list_sort(list(DISTINCT COLUMNS(* EXCLUDE (origem, co_municipio, tp_rede)))) AS '\0'
    FROM both_sheets
    WHERE co_municipio IS NOT NULL
    GROUP BY origem, co_municipio, tp_rede
),
pairs AS (
    SELECT ifnull(a.co_municipio, b.co_municipio) AS co_municipio,
           ifnull(a.tp_rede, b.tp_rede) AS tp_rede, ifnull(a.n, 0) AS n_old,
           ifnull(b.n, 0) AS n_new,
           concat_ws(',',
               if(a.co_uf <> b.co_uf, 'co_uf', NULL),
               if(a.sg_uf <> b.sg_uf, 'sg_uf', NULL),
               if(a.no_municipio <> b.no_municipio, 'no_municipio', NULL),
               if(a.pc_alfabetizado_2023 <> b.pc_alfabetizado_2023, 'pc_alfabetizado_2023', NULL),
               if(a.pc_alfabetizado_2024 <> b.pc_alfabetizado_2024, 'pc_alfabetizado_2024', NULL),
               if(a.pc_alfabetizado_2025 <> b.pc_alfabetizado_2025, 'pc_alfabetizado_2025', NULL),
               if(a.meta_2024 <> b.meta_2024, 'meta_2024', NULL),
               if(a.meta_2025 <> b.meta_2025, 'meta_2025', NULL),
               if(a.meta_2026 <> b.meta_2026, 'meta_2026', NULL),
               if(a.meta_2027 <> b.meta_2027, 'meta_2027', NULL),
               if(a.meta_2028 <> b.meta_2028, 'meta_2028', NULL),
               if(a.meta_2029 <> b.meta_2029, 'meta_2029', NULL),
               if(a.meta_2030 <> b.meta_2030, 'meta_2030', NULL),
               if(a.co_nivel_alfabetizacao <> b.co_nivel_alfabetizacao,
                   'co_nivel_alfabetizacao', NULL),
               if(a.pc_participacao <> b.pc_participacao, 'pc_participacao', NULL)) AS differing
    FROM (SELECT * FROM sets WHERE origem = 'kept') a
    FULL JOIN (SELECT * FROM sets WHERE origem = 'delivery') b
           ON a.co_municipio = b.co_municipio AND a.tp_rede IS NOT DISTINCT FROM b.tp_rede
)
SELECT co_municipio, tp_rede,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END
           AS change_type,
       nullif(differing, '') AS changed_columns, n_old, n_new
FROM pairs
WHERE n_old = 0 OR n_new = 0 OR differing <> ''
