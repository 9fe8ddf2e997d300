SELECT apartment_id, viewed_at AS view_date,
       count(*) AS view_count,
       count(*) - count(user_id) AS anonymous_views,
       count(DISTINCT user_id) AS viewers
FROM raw_user_viewing
WHERE apartment_id IS NOT NULL AND viewed_at IS NOT NULL
GROUP BY ALL
