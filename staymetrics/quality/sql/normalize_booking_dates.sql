SELECT * REPLACE (
    mixed_day_first(booking_date)::VARCHAR AS booking_date,
    mixed_day_first(checkin_date)::VARCHAR AS checkin_date,
    mixed_day_first(checkout_date)::VARCHAR AS checkout_date
)
FROM trimmed_origin_bookings
