WITH {{_silver}}, {{_gold}}
SELECT year, quarter, month, count(*)::BIGINT AS listings, avg(price) AS avg_price FROM star GROUP BY year, quarter, month
