WITH numbered AS (
    SELECT row_number() OVER (ORDER BY
               booking_id NULLS FIRST, user_id NULLS FIRST, apartment_id NULLS FIRST,
               booking_date NULLS FIRST, checkin_date NULLS FIRST, checkout_date NULLS FIRST,
               total_price NULLS FIRST, booking_status NULLS FIRST) AS number,
           greatest(count(*) OVER () - 5, 0) AS before_tail,
           *
    FROM bookings
)
SELECT 'head' AS side, number::INTEGER AS row_no, * EXCLUDE (number, before_tail)
FROM numbered WHERE number <= 5
UNION ALL
SELECT 'tail', (number - before_tail)::INTEGER, * EXCLUDE (number, before_tail)
FROM numbered WHERE number > before_tail
