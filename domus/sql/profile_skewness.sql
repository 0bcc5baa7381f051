WITH {{_raw_numbers}}
SELECT c.column_name,
    CASE WHEN count(r.value) < 3 THEN NULL WHEN min(r.value) = max(r.value) THEN 0.0 ELSE skewness(r.value) END AS skewness
FROM (VALUES ('surface_m2'), ('num_rooms'), ('num_bathrooms'), ('floor'), ('year_built')) c(column_name)
LEFT JOIN raw_numbers r ON r.column_name = c.column_name
GROUP BY c.column_name
