WITH users AS (
    SELECT user_id,
           min(booking_date) AS first_booking_date,
           max(booking_date) AS last_booking_date,
           count(*) AS booking_count,
           sum(total_price)::DECIMAL(20,2) AS total_spent
    FROM confirmed_bookings
    WHERE booking_date IS NOT NULL AND total_price IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_booking_date) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY booking_count) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER
           AS spending_score
FROM users
