SELECT nu_ano_avaliacao, co_municipio, count(*) AS n_scored,
       100 * sum(if(level_no = 0, w, 0)) / sum(w) AS pc_nivel_0,
       100 * sum(if(level_no = 1, w, 0)) / sum(w) AS pc_nivel_1,
       100 * sum(if(level_no = 2, w, 0)) / sum(w) AS pc_nivel_2,
       100 * sum(if(level_no = 3, w, 0)) / sum(w) AS pc_nivel_3,
       100 * sum(if(level_no = 4, w, 0)) / sum(w) AS pc_nivel_4,
       100 * sum(if(level_no = 5, w, 0)) / sum(w) AS pc_nivel_5,
       100 * sum(if(level_no = 6, w, 0)) / sum(w) AS pc_nivel_6,
       100 * sum(if(level_no = 7, w, 0)) / sum(w) AS pc_nivel_7,
       100 * sum(if(level_no = 8, w, 0)) / sum(w) AS pc_nivel_8
FROM (SELECT *, len([s FOR s IN generate_series(650, 825, 25) IF s <= vl_proficiencia_lp])
           AS level_no
      FROM weighted_pupils)
WHERE scored AND tp_dependencia = 3 AND co_municipio IS NOT NULL
GROUP BY ALL
