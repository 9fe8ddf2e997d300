SELECT week(booking_date)::INTEGER AS week, count(DISTINCT user_id)::INTEGER AS repeat_customers
FROM next_booking
WHERE days_between_bookings <= 30
GROUP BY ALL
