WITH changes AS (
    SELECT id AS apartment_id, valid_from AS changed_on,
           lag(price) OVER (PARTITION BY id ORDER BY version) AS old_price, price AS new_price
    FROM listing_price_history
), demand AS (
    SELECT apartment_id AS listing, viewed_at AS on_day, true AS is_view FROM curated_user_viewing
    UNION ALL
    SELECT apartment_id, booking_date, false FROM confirmed_bookings
), days AS (
    SELECT *, changed_on + step::INTEGER AS day, step >= 0 AS is_after,
           day BETWEEN '2020-01-01' AND '2022-12-31' AS is_observed
    FROM changes, range(-28, 28) AS steps(step)
    WHERE old_price IS NOT NULL
), daily AS (
    SELECT days.*,
           if(is_observed, count(*) FILTER (is_view), NULL) AS viewed,
           if(is_observed, count(*) FILTER (NOT is_view), NULL) AS booked
    FROM days LEFT JOIN demand ON listing = apartment_id AND on_day = day
    GROUP BY apartment_id, changed_on, old_price, new_price, step, day, is_after, is_observed
)
SELECT apartment_id, changed_on, old_price, new_price,
       (sum(viewed) FILTER (NOT is_after))::BIGINT AS views_before,
       (sum(viewed) FILTER (is_after))::BIGINT AS views_after,
       (sum(booked) FILTER (NOT is_after))::BIGINT AS bookings_before,
       (sum(booked) FILTER (is_after))::BIGINT AS bookings_after,
       count(viewed) FILTER (NOT is_after)::INTEGER AS days_before,
       count(viewed) FILTER (is_after)::INTEGER AS days_after
FROM daily
GROUP BY ALL
