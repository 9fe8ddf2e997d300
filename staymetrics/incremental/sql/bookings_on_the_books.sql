WITH days AS (
    SELECT DATE '2022-12-31' + step::INTEGER AS snapshot_date FROM range(29) AS steps(step)
), winners AS (
    SELECT *
    FROM days JOIN raw_booking_updates ON (changed_at AT TIME ZONE 'UTC')::DATE <= snapshot_date
    WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, booking_id ORDER BY changed_at DESC, update_id DESC
    ) = 1
), states AS (
    SELECT snapshot_date, booking_status, checkin_date, total_price
    FROM days CROSS JOIN curated_bookings ANTI JOIN winners USING (snapshot_date, booking_id)
    UNION ALL
    SELECT snapshot_date, booking_status, checkin_date, total_price
    FROM winners SEMI JOIN complete_changes USING (update_id)
)
SELECT snapshot_date, date_trunc('month', checkin_date)::DATE AS checkin_month,
       count(*) AS booking_count, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS booked_value
FROM states
WHERE booking_status = 'confirmed' AND checkin_date > snapshot_date
GROUP BY ALL
