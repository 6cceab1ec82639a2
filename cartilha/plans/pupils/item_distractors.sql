WITH choices AS (
    SELECT co_item, answer, bool_or(correct = 1) AS is_key, count(given) AS n_answers,
           avg(score) AS mean_score
    FROM (SELECT co_item, answer, correct, score, 1 AS given FROM marked_answers
          UNION ALL
          SELECT co_item, tx_gabarito, 1, NULL, NULL
          FROM answer_key SEMI JOIN marked_answers USING (co_item))
    GROUP BY ALL
)
SELECT choices.*, n_answers / n_question AS share,
       if(n_key = 0, NOT is_key, mean_score > key_score) AS beats_key, n_key = 0 AS key_unchosen
FROM choices
JOIN (SELECT co_item, sum(n_answers) AS n_question, max(mean_score) FILTER (is_key) AS key_score,
             sum(n_answers) FILTER (is_key) AS n_key
      FROM choices
      GROUP BY co_item) USING (co_item)
