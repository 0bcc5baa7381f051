WITH {{_silver}}, {{_gold}}
SELECT country, city, count(*)::BIGINT AS listings, avg(price) AS avg_price FROM star GROUP BY country, city
