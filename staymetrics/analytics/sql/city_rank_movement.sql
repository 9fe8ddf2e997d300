WITH ranked AS (
    SELECT date_trunc('week', booking_date)::DATE AS week_start, cityname,
           count(*) AS booking_count,
           (rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC))::INTEGER AS city_rank
    FROM curated_bookings JOIN listing_cities USING (apartment_id)
    WHERE booking_date IS NOT NULL
    GROUP BY week_start, cityname
)
SELECT this.*,
       coalesce(earlier.booking_count, 0) AS previous_count,
       earlier.city_rank AS previous_rank,
       earlier.city_rank - this.city_rank AS places_gained
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.cityname = this.cityname AND earlier.week_start = this.week_start - 7
