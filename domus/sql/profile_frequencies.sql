SELECT column_name, value, count(*)::BIGINT AS row_count FROM (
    UNPIVOT (SELECT energy_rating, parking, heating_type, condition, property_type, country FROM listing_bronze)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY 1, 2
