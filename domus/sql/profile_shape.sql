SELECT count(*)::BIGINT AS row_count, 17::BIGINT AS column_count FROM listing_bronze
