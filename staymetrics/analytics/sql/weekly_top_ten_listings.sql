WITH earnings AS (
    SELECT date_trunc('week', booking_date)::DATE AS week_start, apartment_id,
           sum(total_price)::DECIMAL(20,2) AS revenue, count(*) AS booking_count
    FROM confirmed_bookings
    WHERE booking_date IS NOT NULL AND total_price IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, apartment_id))::INTEGER
           AS place,
       apartment_id, revenue, booking_count,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY week_start), 0) AS revenue_share
FROM earnings
QUALIFY place <= 10
