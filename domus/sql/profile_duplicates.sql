SELECT *, count(*)::BIGINT AS copies FROM listing_bronze GROUP BY ALL HAVING count(*) > 1
