SELECT v.apartment_id,
       count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT b.user_id) AS bookers,
       count(DISTINCT b.user_id) FILTER (booking_status = 'confirmed') AS confirmed_bookers,
       confirmed_bookers / viewers AS conversion_rate
FROM curated_user_viewing v LEFT JOIN curated_bookings b
  ON b.user_id = v.user_id AND b.apartment_id = v.apartment_id
 AND booking_date BETWEEN viewed_at AND viewed_at + 30
WHERE viewed_at IS NOT NULL
GROUP BY v.apartment_id
