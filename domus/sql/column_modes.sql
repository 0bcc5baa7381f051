WITH {{_latest}}
SELECT m_property_type AS property_type, m_country AS country, m_city AS city, m_neighborhood AS neighborhood,
    m_heating_type AS heating_type, m_parking AS parking, m_energy_rating AS energy_rating, m_listing_date AS listing_date
FROM modes
