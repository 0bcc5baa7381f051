WITH {{_silver}}, {{_gold}}
SELECT country, count(*)::BIGINT AS listings, avg(property_age) AS avg_age FROM star GROUP BY country
