SELECT date_trunc('week', booking_date)::DATE AS week_start,
       count(DISTINCT user_id) AS booking_users,
       count(DISTINCT user_id) FILTER (days_between_bookings <= 30) AS repeat_users,
       repeat_users / booking_users AS repeat_rate
FROM next_booking
WHERE booking_date IS NOT NULL
GROUP BY week_start
