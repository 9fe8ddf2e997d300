SELECT DISTINCT booking_id, user_id, apartment_id, booking_date, viewed_at,
       (booking_date - viewed_at)::INTEGER AS days_before
FROM curated_bookings
JOIN (SELECT DISTINCT * FROM curated_user_viewing) USING (user_id, apartment_id)
WHERE days_before BETWEEN 0 AND 7
