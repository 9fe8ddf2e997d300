WITH sources(table_name, row_count) AS (
    SELECT 'apartment_attributes', count(*) FROM apartment_attributes
    UNION ALL SELECT 'apartments', count(*) FROM apartments
    UNION ALL SELECT 'bookings', count(*) FROM bookings
    UNION ALL SELECT 'user_viewing', count(*) FROM user_viewing
)
SELECT 'raw_data' AS layer, * FROM sources
UNION ALL SELECT 'archive', * FROM sources
UNION ALL SELECT 'curated', 'apartment_attributes', count(*) FROM curated_apartment_attributes
UNION ALL SELECT 'curated', 'apartments', count(*) FROM curated_apartments
UNION ALL SELECT 'curated', 'bookings', count(*) FROM curated_bookings
UNION ALL SELECT 'curated', 'user_viewing', count(*) FROM curated_user_viewing
UNION ALL SELECT 'presentation', 'average_listing_price', count(*) FROM average_listing_price
UNION ALL SELECT 'presentation', 'occupancy_rate', count(*) FROM occupancy_rate
UNION ALL SELECT 'presentation', 'popular_cities', count(*) FROM popular_cities
UNION ALL SELECT 'presentation', 'top_listings', count(*) FROM top_listings
UNION ALL SELECT 'presentation', 'bookings_per_user', count(*) FROM bookings_per_user
UNION ALL SELECT 'presentation', 'avg_booking_duration', count(*) FROM avg_booking_duration
UNION ALL SELECT 'presentation', 'repeat_customers', count(*) FROM repeat_customers
