WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (
        SELECT user_id, viewed_at AS day FROM curated_user_viewing
        UNION SELECT user_id, booking_date FROM curated_bookings
    )
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
