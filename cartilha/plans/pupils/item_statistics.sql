SELECT co_item, count(answer) AS n_answers, count(*) FILTER (correct = 1) AS n_correct,
       count(*) FILTER (answer = '.') AS n_blank, avg(correct) AS share_correct,
       CASE WHEN count(DISTINCT score) > 1
           AND count(DISTINCT correct) FILTER (score IS NOT NULL) > 1
            THEN corr(correct, score) END AS discrimination
FROM (SELECT DISTINCT co_item FROM answer_key) LEFT JOIN marked_answers USING (co_item)
GROUP BY co_item
