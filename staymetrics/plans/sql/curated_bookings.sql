-- The distinct complete rows, typed.
SELECT * REPLACE (
    year_first_date(booking_date) AS booking_date,
    year_first_date(checkin_date) AS checkin_date,
    year_first_date(checkout_date) AS checkout_date,
    try_cast(number_text(total_price) AS DECIMAL(10,2)) AS total_price
)
FROM (
    SELECT DISTINCT * FROM trimmed_bookings
    WHERE COLUMNS(*) IS NOT NULL
)
