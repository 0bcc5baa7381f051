WITH {{_raw_numbers}}
SELECT c.column_name, count(r.value)::BIGINT AS value_count, avg(r.value) AS mean, stddev_samp(r.value) AS std,
    min(r.value) AS min, quantile_cont(r.value, 0.25) AS p25, quantile_cont(r.value, 0.5) AS p50,
    quantile_cont(r.value, 0.75) AS p75, max(r.value) AS max
FROM (VALUES ('surface_m2'), ('num_rooms'), ('num_bathrooms'), ('floor'), ('year_built'), ('price')) c(column_name)
LEFT JOIN raw_numbers r ON r.column_name = c.column_name
GROUP BY c.column_name
