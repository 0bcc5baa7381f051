raw_numbers AS (
    SELECT column_name, TRY_CAST(trim(value, ' ') AS DOUBLE) AS value FROM (
        UNPIVOT (SELECT surface_m2, num_rooms, num_bathrooms, floor, year_built, price FROM listing_bronze)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
    WHERE regexp_full_match(trim(value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
