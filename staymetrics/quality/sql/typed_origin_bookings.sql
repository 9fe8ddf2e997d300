-- The hand-exported bookings, typed, with null for what cannot be read.
SELECT * REPLACE (
    booking_date::DATE AS booking_date,
    checkin_date::DATE AS checkin_date,
    checkout_date::DATE AS checkout_date,
    try_cast(number_text(total_price) AS DECIMAL(10,2)) AS total_price
)
FROM normalize_booking_dates
