num AS (
    SELECT *,
        trim(listing_id, ' ') AS t_id, trim(num_rooms, ' ') AS t_rooms, trim(num_bathrooms, ' ') AS t_baths,
        trim(floor, ' ') AS t_floor, trim(year_built, ' ') AS t_year, trim(surface_m2, ' ') AS t_surface,
        regexp_replace(price, '[^0-9.]', '', 'g') AS t_price, trim(listing_date, ' ') AS t_date
    FROM listing_bronze
),
clean AS (
    SELECT
        CASE WHEN regexp_full_match(t_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(TRY_CAST(t_id AS DECIMAL(38,0)) AS BIGINT) END AS listing_id,
        CASE WHEN lower(trim(property_type, ' ')) = 'apt' THEN 'apartment'
             ELSE NULLIF(lower(trim(property_type, ' ')), '') END AS property_type,
        NULLIF(trim(country, ' '), '') AS country,
        NULLIF(trim(city, ' '), '') AS city,
        CASE WHEN lower(trim(neighborhood, ' ')) IN ('suburb', 'suburbs') THEN 'Suburbs'
             WHEN lower(trim(neighborhood, ' ')) IN ('city center', 'city centre', 'center', 'centre') THEN 'City Center'
             WHEN trim(neighborhood, ' ') = '' THEN NULL
             ELSE array_to_string(list_transform(range(1, length(trim(neighborhood, ' ')) + 1), lambda i:
                  CASE WHEN i = 1 OR substr(trim(neighborhood, ' '), i - 1, 1) IN (' ', '-', '/', '_')
                       THEN upper(substr(trim(neighborhood, ' '), i, 1))
                       ELSE lower(substr(trim(neighborhood, ' '), i, 1)) END), '') END AS neighborhood,
        CASE WHEN regexp_full_match(t_surface, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(t_surface AS DOUBLE) BETWEEN 15 AND 1000 THEN TRY_CAST(t_surface AS DOUBLE) END AS surface_m2,
        CASE WHEN regexp_full_match(t_rooms, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(TRY_CAST(t_rooms AS DECIMAL(38,0)) AS BIGINT) END AS num_rooms,
        CASE WHEN regexp_full_match(t_baths, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(TRY_CAST(t_baths AS DECIMAL(38,0)) AS BIGINT) END AS num_bathrooms,
        CASE WHEN regexp_full_match(t_floor, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(TRY_CAST(t_floor AS DECIMAL(38,0)) AS BIGINT) END AS floor,
        CASE WHEN regexp_full_match(t_year, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(TRY_CAST(t_year AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1800 AND 2026
             THEN TRY_CAST(TRY_CAST(t_year AS DECIMAL(38,0)) AS BIGINT) END AS year_built,
        CASE WHEN regexp_full_match(t_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(t_price AS DOUBLE) BETWEEN 5000 AND 5000000 THEN TRY_CAST(t_price AS DOUBLE) END AS price,
        COALESCE(
            CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t_date, '%Y-%m-%d')::DATE END,
            CASE WHEN regexp_full_match(t_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t_date, '%d/%m/%Y')::DATE END,
            CASE WHEN regexp_full_match(t_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(t_date, '%d.%m.%Y')::DATE END,
            CASE WHEN regexp_full_match(t_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(t_date, '%m-%d-%Y')::DATE END
        ) AS listing_date,
        CASE WHEN trim(heating_type, ' ') = '' THEN NULL
             ELSE array_to_string(list_transform(range(1, length(trim(heating_type, ' ')) + 1), lambda i:
                  CASE WHEN i = 1 OR substr(trim(heating_type, ' '), i - 1, 1) IN (' ', '-', '/', '_')
                       THEN upper(substr(trim(heating_type, ' '), i, 1))
                       ELSE lower(substr(trim(heating_type, ' '), i, 1)) END), '') END AS heating_type,
        CASE WHEN lower(trim(parking, ' ')) IN ('yes', 'y', 'true', '1') THEN TRUE
             WHEN lower(trim(parking, ' ')) IN ('no', 'n', 'false', '0') THEN FALSE END AS parking,
        NULLIF(upper(trim(energy_rating, ' ')), '') AS energy_rating,
        CASE WHEN regexp_full_match(_loaded_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(_loaded_at, '%Y-%m-%d %H:%M:%S') END AS bronze_loaded_at,
        NULLIF(lower(trim(condition, ' ')), '') AS condition_clean,
        _loaded_at AS raw_loaded_at
    FROM num
)
