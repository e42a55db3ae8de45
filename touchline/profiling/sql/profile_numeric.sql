SELECT table_name, column_name, count(x) AS value_count, count(x) FILTER (x = 0) AS zero_count,
       count(x) FILTER (x < 0) AS negative_count, min(x) AS minimum, max(x) AS maximum,
       avg(x) AS mean, stddev_samp(x) AS std_dev,
       if(min(x) < max(x), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
       if(min(x) < max(x), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY table_name, column_name) AS d FROM {{measure_values}})
GROUP BY table_name, column_name
