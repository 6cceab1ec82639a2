SELECT count(*) AS n_values, avg(v) AS mean_value, median(v) AS median_value,
       stddev_samp(v) AS stddev_value
FROM sheet_results
