SELECT date_trunc('month', booking_date)::DATE AS month_start,
       CASE
           WHEN ahead > 90 THEN '91+' WHEN ahead > 30 THEN '31-90' WHEN ahead > 7 THEN '8-30'
           WHEN ahead >= 0 THEN '0-7' WHEN ahead < 0 THEN 'negative' ELSE 'unknown'
       END AS lead_band,
       count(*) AS booking_count,
       count(*) FILTER (canceled) AS canceled_count,
       canceled_count / booking_count AS cancel_rate,
       coalesce(sum(total_price) FILTER (canceled), 0)::DECIMAL(20,2) AS canceled_value
FROM (
    SELECT *, checkin_date - booking_date AS ahead,
           lower(booking_status) IN ('canceled', 'cancelled') AS canceled
    FROM curated_bookings
    WHERE booking_date IS NOT NULL
)
GROUP BY month_start, lead_band
