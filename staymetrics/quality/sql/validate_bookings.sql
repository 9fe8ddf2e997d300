WITH typed AS (
    SELECT *,
           year_first_date(booking_date) AS booked,
           year_first_date(checkin_date) AS arrives,
           year_first_date(checkout_date) AS leaves,
           try_cast(number_text(total_price) AS DECIMAL(10,2)) AS price
    FROM trimmed_bookings
)
SELECT * EXCLUDE (booked, arrives, leaves, price)
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN booking_id IS NULL OR user_id IS NULL OR apartment_id IS NULL
               OR booking_date IS NULL OR checkin_date IS NULL OR checkout_date IS NULL
               OR total_price IS NULL OR booking_status IS NULL THEN 'missing_value' END,
        CASE WHEN (booking_date IS NOT NULL AND booked IS NULL)
               OR (checkin_date IS NOT NULL AND arrives IS NULL)
               OR (checkout_date IS NOT NULL AND leaves IS NULL)
               OR (total_price IS NOT NULL AND price IS NULL) THEN 'failed_conversion' END,
        CASE WHEN leaves <= arrives THEN 'no_nights' END,
        CASE WHEN booked > arrives THEN 'booked_after_checkin' END,
        CASE WHEN price <= 0 THEN 'price_not_positive' END,
        CASE WHEN apartment_id IS NOT NULL
              AND NOT EXISTS (FROM apartments WHERE id = apartment_id) THEN 'unknown_listing' END
    ) AS reasons
    FROM typed
)
WHERE reasons <> ''
