WITH bins AS (
    SELECT lo, hi, unnest(generate_series(1, if(lo = hi, 1, 30)))::INTEGER AS bin_no
    FROM (SELECT DISTINCT lo, hi FROM sheet_results)
),
binned AS (
    SELECT v, if(lo = hi, 1, least(floor(30 * (v - lo) / (hi - lo)) + 1, 30)) AS bin
    FROM sheet_results
)
SELECT bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_lower,
       lo + bin_no * (hi - lo) / 30 AS bin_upper, count(v) AS n_values
FROM bins LEFT JOIN binned ON bin = bin_no
GROUP BY bin_no, lo, hi
