SELECT point_no::INTEGER AS point_no, x,
       avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       density * n * (hi - lo) / 30 AS scaled_count
FROM (SELECT *, lo + (point_no - 1) * (hi - lo) / 199 AS x, sd * pow(n, -0.2) AS h
      FROM (SELECT *, unnest(generate_series(1, 200)) AS point_no FROM sheet_results WHERE lo < hi))
GROUP BY point_no, x, n, lo, hi
