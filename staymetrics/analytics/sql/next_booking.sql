SELECT booking_id, user_id, booking_date,
       lead(booking_date) OVER (PARTITION BY user_id ORDER BY booking_date NULLS FIRST, booking_id)
           AS next_booking_date,
       (next_booking_date - booking_date)::INTEGER AS days_between_bookings
FROM curated_bookings
