SELECT count(*) AS n_checks,
       count(*) FILTER (status = 'PASS') AS n_pass,
       count(*) FILTER (status = 'WARN') AS n_warn,
       count(*) FILTER (status = 'FAIL') AS n_fail,
       (n_fail > 0)::INTEGER AS exit_code
FROM (SELECT status FROM audit_silver UNION ALL SELECT status FROM audit_gold)
