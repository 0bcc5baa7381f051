WITH {{_silver}}, {{_gold}}
SELECT country, year, month, count(*)::BIGINT AS listings, avg(price) AS avg_price FROM star GROUP BY country, year, month
