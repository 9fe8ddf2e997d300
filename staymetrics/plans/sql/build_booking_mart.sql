SELECT booking_id, booking_status, total_price,
       apartment_id AS listing_key, apartment_id, cityname, price AS listing_price,
       cityname IS NULL AND id IS NULL AS is_unknown,
       user_id AS guest_key, user_id,
       min(booking_date) OVER (PARTITION BY user_id) AS first_booking_date,
       coalesce(strftime(booking_date, '%Y%m%d')::INTEGER, 0) AS date_key,
       date_trunc('week', booking_date)::DATE AS week_start
FROM curated_bookings
LEFT JOIN listing_cities USING (apartment_id)
LEFT JOIN listing_prices ON id = apartment_id
