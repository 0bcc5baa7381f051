SELECT * FROM listing_bronze
