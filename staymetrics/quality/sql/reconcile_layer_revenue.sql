WITH amounts AS (
    SELECT 'raw' AS layer, week(booking_date) AS week, total_price AS amount
    FROM raw_bookings WHERE booking_status = 'confirmed'
    UNION ALL
    SELECT 'distinct', week(year_first_date(booking_date)),
           try_cast(number_text(total_price) AS DECIMAL(10,2))
    FROM (SELECT DISTINCT * FROM trimmed_bookings) WHERE booking_status = 'confirmed'
    UNION ALL
    SELECT 'curated', week(booking_date), total_price FROM confirmed_bookings
    UNION ALL
    SELECT 'presented', week, total_revenue FROM top_listings
), totals AS (
    SELECT week,
           coalesce(sum(amount) FILTER (layer = 'raw'), 0) AS in_raw,
           coalesce(sum(amount) FILTER (layer = 'distinct'), 0) AS in_distinct,
           coalesce(sum(amount) FILTER (layer = 'curated'), 0) AS in_curated,
           coalesce(sum(amount) FILTER (layer = 'presented'), 0) AS in_presented
    FROM amounts
    GROUP BY week
)
SELECT week::INTEGER AS week,
       in_raw::DECIMAL(20,2) AS raw_revenue,
       (in_raw - in_distinct)::DECIMAL(20,2) AS repeat_revenue,
       (in_distinct - in_curated)::DECIMAL(20,2) AS incomplete_revenue,
       in_curated::DECIMAL(20,2) AS curated_revenue,
       in_presented::DECIMAL(20,2) AS presented_revenue
FROM totals
