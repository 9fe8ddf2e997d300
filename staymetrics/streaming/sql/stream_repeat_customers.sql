SELECT user_id,
       count(*) AS booking_count,
       count(*) FILTER (days_between_bookings <= 30) AS repeat_bookings,
       min(next_booking_date) FILTER (days_between_bookings <= 30) AS first_repeat_date,
       max(next_booking_date) FILTER (days_between_bookings <= 30) AS last_repeat_date
FROM next_booking
WHERE booking_date IS NOT NULL
GROUP BY user_id
HAVING repeat_bookings > 0
