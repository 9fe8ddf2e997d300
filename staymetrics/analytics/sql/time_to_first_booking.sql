WITH new_listings AS (
    SELECT id, min(listing_created_on) AS created FROM curated_apartments GROUP BY id
    HAVING created BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
), firsts AS (
    SELECT created, (
        SELECT min(booking_date) FROM confirmed_bookings
        WHERE apartment_id = id AND booking_date BETWEEN created AND DATE '2022-12-31'
    ) AS first_booking
    FROM new_listings
), waits AS (
    SELECT year(created)::INTEGER AS created_in, first_booking,
           ((coalesce(first_booking, DATE '2022-12-31') - created) // 7 + 1)::INTEGER AS week
    FROM firsts
), weeks AS (
    SELECT created_in, week, count(first_booking) AS first_booked,
           count(*) - count(first_booking) AS censored,
           (SELECT count(*) FROM waits AS other
            WHERE other.created_in = waits.created_in AND other.week >= waits.week) AS waiting
    FROM waits GROUP BY created_in, week
)
SELECT *, product(1 - first_booked / waiting) OVER so_far AS unbooked_share
FROM weeks
WINDOW so_far AS (PARTITION BY created_in ORDER BY week)
