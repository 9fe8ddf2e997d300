WITH in_period AS (
    FROM curated_user_viewing WHERE viewed_at BETWEEN '2022-10-01' AND '2022-12-31'
)
SELECT DISTINCT id,
       (SELECT max(booking_date) FROM confirmed_bookings
        WHERE apartment_id = id AND booking_date < '2022-10-01') AS last_booking_date,
       (SELECT count(*) FROM in_period WHERE apartment_id = id) AS view_count,
       (SELECT count(DISTINCT user_id) FROM in_period WHERE apartment_id = id) AS viewers
FROM curated_apartments
WHERE lower(is_active) IN ('t', 'true', 'y', 'yes', '1')
  AND listing_created_on < '2022-10-01'
  AND NOT EXISTS (
      FROM confirmed_bookings
      WHERE apartment_id = id AND booking_date BETWEEN '2022-10-01' AND '2022-12-31'
  )
