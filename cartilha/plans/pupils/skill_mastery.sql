SELECT co_uf, ds_habilidade, count(*) AS n_answers, sum(correct)::BIGINT AS n_correct,
       avg(correct) AS share_correct, avg(correct - national) AS gap_to_country
FROM (SELECT *, avg(correct) OVER (PARTITION BY ds_habilidade) AS national
      FROM marked_answers
      JOIN (SELECT DISTINCT co_item, ds_habilidade FROM aeeb_ts_item) USING (co_item))
WHERE ds_habilidade IS NOT NULL
GROUP BY co_uf, ds_habilidade
