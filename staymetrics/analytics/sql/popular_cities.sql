SELECT cityname, week(booking_date)::INTEGER AS week, count(*)::INTEGER AS booking_count
FROM bookings_with_attributes
GROUP BY ALL
