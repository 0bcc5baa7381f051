dim_location AS (
    SELECT ROW_NUMBER() OVER (ORDER BY country ASC NULLS LAST, city ASC NULLS LAST, neighborhood ASC NULLS LAST)::BIGINT
        AS location_sk, country, city, neighborhood
    FROM (SELECT DISTINCT country, city, neighborhood FROM silver WHERE country IS NOT NULL AND city IS NOT NULL)
),
dim_property AS (
    SELECT ROW_NUMBER() OVER (ORDER BY property_type ASC NULLS LAST, energy_rating ASC NULLS LAST,
        heating_type ASC NULLS LAST, parking ASC NULLS LAST)::BIGINT AS property_sk,
        property_type, heating_type, energy_rating, parking
    FROM (SELECT DISTINCT property_type, heating_type, energy_rating, parking FROM silver WHERE property_type IS NOT NULL)
),
dim_date AS (
    SELECT ROW_NUMBER() OVER (ORDER BY full_date)::BIGINT AS date_sk, full_date, year(full_date)::BIGINT AS year,
        quarter(full_date)::BIGINT AS quarter, month(full_date)::BIGINT AS month, strftime(full_date, '%b') AS month_name
    FROM (SELECT DISTINCT listing_date AS full_date FROM silver WHERE listing_date IS NOT NULL)
),
fact_listings AS (
    SELECT ROW_NUMBER() OVER (ORDER BY s.listing_id)::BIGINT AS listing_sk, s.listing_id, l.location_sk, p.property_sk,
        d.date_sk, s.price, s.surface_m2, s.price_per_m2, s.num_rooms, s.num_bathrooms, s.floor, s.property_age,
        s.condition
    FROM silver s
    LEFT JOIN dim_location l ON s.country = l.country AND s.city = l.city AND s.neighborhood IS NOT DISTINCT FROM l.neighborhood
    LEFT JOIN dim_property p ON s.property_type = p.property_type AND s.heating_type = p.heating_type
        AND s.energy_rating = p.energy_rating AND s.parking = p.parking
    LEFT JOIN dim_date d ON s.listing_date = d.full_date
),
star AS (
    SELECT f.listing_id, l.country, l.city, l.neighborhood, p.property_type, p.heating_type, p.energy_rating, p.parking,
        d.full_date, d.year, d.quarter, d.month, d.month_name, f.price, f.surface_m2, f.price_per_m2, f.num_rooms,
        f.num_bathrooms, f.floor, f.property_age, f.condition
    FROM fact_listings f
    LEFT JOIN dim_location l ON f.location_sk = l.location_sk
    LEFT JOIN dim_property p ON f.property_sk = p.property_sk
    LEFT JOIN dim_date d ON f.date_sk = d.date_sk
)
