WITH merged AS (
    SELECT apartment_id, week(booking_date)::INTEGER AS week,
           try_cast(sum(total_price) AS DECIMAL(10,2)) AS total_revenue
    FROM merge_booking_updates
    WHERE booking_status = 'confirmed'
    GROUP BY ALL
)
SELECT merged.*, earlier.total_revenue AS previous_revenue, earlier.apartment_id IS NULL AS is_new
FROM merged LEFT JOIN top_listings earlier
  ON earlier.apartment_id = merged.apartment_id AND earlier.week IS NOT DISTINCT FROM merged.week
