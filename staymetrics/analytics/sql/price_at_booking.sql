SELECT booking_id, apartment_id, booking_date, total_price,
       price AS asking_price,
       last_modified_timestamp AS price_date,
       abs(checkout_date - checkin_date)::INTEGER AS nights,
       (total_price - price::DECIMAL(20,2) * nights)::DECIMAL(20,2) AS price_difference
FROM (SELECT *, row_number() OVER () AS row_no FROM curated_bookings)
LEFT JOIN (FROM curated_apartment_updates WHERE price IS NOT NULL)
  ON id = apartment_id AND last_modified_timestamp <= booking_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY price_date DESC, update_id DESC) = 1
