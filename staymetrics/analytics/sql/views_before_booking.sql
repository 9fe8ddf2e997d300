SELECT b.*,
       count(viewed_at) AS all_views,
       count(viewed_at) FILTER (v.apartment_id = b.apartment_id) AS listing_views,
       min(viewed_at) FILTER (v.apartment_id = b.apartment_id) AS first_view_date,
       max(viewed_at) FILTER (v.apartment_id = b.apartment_id) AS last_view_date
FROM (
    SELECT DISTINCT booking_id, user_id, apartment_id, booking_date
    FROM curated_bookings
    WHERE booking_date IS NOT NULL
) b
LEFT JOIN curated_user_viewing v
  ON v.user_id = b.user_id AND viewed_at BETWEEN booking_date - 30 AND booking_date
GROUP BY ALL
