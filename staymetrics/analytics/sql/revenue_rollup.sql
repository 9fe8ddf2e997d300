SELECT CASE grouping(cityname, booking_year, booking_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'city' ELSE 'total'
       END AS grain,
       cityname, booking_year, booking_month,
       count(*) AS booking_count,
       count(DISTINCT user_id) AS guests,
       coalesce(sum(total_price), 0)::DECIMAL(20,2) AS revenue
FROM (
    SELECT *, year(booking_date)::INTEGER AS booking_year,
           month(booking_date)::INTEGER AS booking_month
    FROM confirmed_bookings LEFT JOIN listing_cities USING (apartment_id)
)
GROUP BY ROLLUP (cityname, booking_year, booking_month)
