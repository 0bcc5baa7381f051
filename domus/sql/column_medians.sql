WITH {{_latest}}
SELECT m_surface_m2 AS surface_m2, m_num_rooms AS num_rooms, m_num_bathrooms AS num_bathrooms, m_floor AS floor,
    m_year_built AS year_built, m_price AS price FROM medians
