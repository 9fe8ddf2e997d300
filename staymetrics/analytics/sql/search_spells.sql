WITH paused AS (
    SELECT *, viewed_at - lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at) AS pause
    FROM curated_user_viewing
    WHERE viewed_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY user_id ORDER BY viewed_at) AS spell
    FROM paused
), spells AS (
    SELECT user_id, min(viewed_at) AS spell_start, max(viewed_at) AS spell_end,
           count(*) AS view_count, count(DISTINCT apartment_id) AS listings_viewed
    FROM numbered
    GROUP BY user_id, spell
)
SELECT *, EXISTS (
    FROM curated_bookings b
    WHERE b.user_id = spells.user_id AND booking_date BETWEEN spell_start AND spell_end + 7
) AS booked
FROM spells
