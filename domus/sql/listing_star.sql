WITH {{_silver}}, {{_gold}}
SELECT * EXCLUDE (condition) FROM star
