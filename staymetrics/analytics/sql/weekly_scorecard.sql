WITH events AS (
    SELECT listing_created_on AS day, id FROM curated_apartments
    UNION ALL BY NAME
    SELECT viewed_at AS day, user_id AS viewer FROM curated_user_viewing
    UNION ALL BY NAME
    SELECT booking_date AS day, user_id AS booker, total_price,
           booking_status = 'confirmed' AS confirmed
    FROM curated_bookings
)
SELECT date_trunc('week', day)::DATE AS week_start,
       count(DISTINCT id) AS new_listings,
       count(viewer) AS view_count,
       count(DISTINCT viewer) AS viewers,
       count(booker) AS booking_count,
       count(DISTINCT booker) AS booking_users,
       count(*) FILTER (confirmed) AS confirmed_count,
       coalesce(sum(total_price) FILTER (confirmed), 0)::DECIMAL(20,2) AS revenue
FROM events
WHERE day IS NOT NULL
GROUP BY week_start
