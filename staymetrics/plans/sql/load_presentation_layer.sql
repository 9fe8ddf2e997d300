SELECT 'average_listing_price' AS metric, week AS period, NULL::VARCHAR AS cityname,
       NULL::BIGINT AS entity_id, average_listing_price::DOUBLE AS metric_value
FROM average_listing_price
UNION ALL
SELECT 'occupancy_rate', month, NULL, NULL, occupancy_rate FROM occupancy_rate
UNION ALL
SELECT 'popular_cities', week, cityname, NULL, booking_count FROM popular_cities
UNION ALL
SELECT 'top_listings', week, NULL, apartment_id, total_revenue FROM top_listings
UNION ALL
SELECT 'bookings_per_user', week, NULL, user_id, total_bookings FROM bookings_per_user
UNION ALL
SELECT 'avg_booking_duration', week, NULL, NULL, avg_booking_duration FROM avg_booking_duration
UNION ALL
SELECT 'repeat_customers', week, NULL, NULL, repeat_customers FROM repeat_customers
