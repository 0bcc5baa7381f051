SELECT
    CASE WHEN listing_id = '' OR listing_id IN ({{_markers}}) THEN NULL ELSE listing_id END AS listing_id,
    CASE WHEN property_type = '' OR property_type IN ({{_markers}}) THEN NULL ELSE property_type END AS property_type,
    CASE WHEN country = '' OR country IN ({{_markers}}) THEN NULL ELSE country END AS country,
    CASE WHEN city = '' OR city IN ({{_markers}}) THEN NULL ELSE city END AS city,
    CASE WHEN neighborhood = '' OR neighborhood IN ({{_markers}}) THEN NULL ELSE neighborhood END AS neighborhood,
    CASE WHEN surface_m2 = '' OR surface_m2 IN ({{_markers}}) THEN NULL ELSE surface_m2 END AS surface_m2,
    CASE WHEN num_rooms = '' OR num_rooms IN ({{_markers}}) THEN NULL ELSE num_rooms END AS num_rooms,
    CASE WHEN num_bathrooms = '' OR num_bathrooms IN ({{_markers}}) THEN NULL ELSE num_bathrooms END AS num_bathrooms,
    CASE WHEN floor = '' OR floor IN ({{_markers}}) THEN NULL ELSE floor END AS floor,
    CASE WHEN year_built = '' OR year_built IN ({{_markers}}) THEN NULL ELSE year_built END AS year_built,
    CASE WHEN price = '' OR price IN ({{_markers}}) THEN NULL ELSE price END AS price,
    CASE WHEN listing_date = '' OR listing_date IN ({{_markers}}) THEN NULL ELSE listing_date END AS listing_date,
    CASE WHEN condition = '' OR condition IN ({{_markers}}) THEN NULL ELSE condition END AS condition,
    CASE WHEN heating_type = '' OR heating_type IN ({{_markers}}) THEN NULL ELSE heating_type END AS heating_type,
    CASE WHEN parking = '' OR parking IN ({{_markers}}) THEN NULL ELSE parking END AS parking,
    CASE WHEN energy_rating = '' OR energy_rating IN ({{_markers}}) THEN NULL ELSE energy_rating END AS energy_rating,
    CASE WHEN _loaded_at = '' OR _loaded_at IN ({{_markers}}) THEN NULL ELSE _loaded_at END AS _loaded_at
FROM listing_bronze
