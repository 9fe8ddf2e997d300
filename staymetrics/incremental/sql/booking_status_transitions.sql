WITH earlier AS (
    SELECT booking_id, min(booking_status) AS status_before, sum(total_price) AS price_before
    FROM curated_bookings GROUP BY booking_id
)
SELECT status_before, booking_status AS status_after, count(*) AS booking_count,
       coalesce(sum(price_before), 0)::DECIMAL(20,2) AS value_before,
       coalesce(sum(total_price), 0)::DECIMAL(20,2) AS value_after
FROM (SELECT booking_id FROM winning_changes)
LEFT JOIN earlier USING (booking_id)
LEFT JOIN merge_booking_updates USING (booking_id)
GROUP BY ALL
