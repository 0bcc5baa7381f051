WITH {{_latest}}
SELECT city, list_sort(list_distinct(list(country))) AS countries, count(*)::BIGINT AS listings
FROM latest WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY city HAVING count(DISTINCT country) >= 2
