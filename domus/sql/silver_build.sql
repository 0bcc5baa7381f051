WITH {{_silver}}
SELECT * EXCLUDE (condition) FROM silver
