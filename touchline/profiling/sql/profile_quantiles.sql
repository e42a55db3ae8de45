SELECT table_name, column_name, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
       mad(x) AS median_abs_dev
FROM {{measure_values}}
GROUP BY ALL
