SELECT results.*, census.co_entidade IS NOT NULL AS in_census, census.* EXCLUDE (co_entidade)
FROM (SELECT nu_ano_avaliacao, co_entidade, count(*) AS n_pupils, count(w) AS n_scored,
             100 * sum(w * in_alfabetizado) / sum(w) AS pc_alfabetizado,
             sum(w * vl_proficiencia_lp) / sum(w) AS vl_media_lp
      FROM weighted_pupils
      WHERE co_entidade IS NOT NULL
      GROUP BY ALL) results
LEFT JOIN latest_school_records census ON census.co_entidade = results.co_entidade
