WITH in_cohorts AS (
    SELECT *, date_trunc('month', min(booking_date) OVER (PARTITION BY user_id))::DATE
               AS cohort_month
    FROM confirmed_bookings
    WHERE booking_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM in_cohorts GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, booking_date)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users,
       cohort_size,
       active_users / cohort_size AS retention,
       coalesce(sum(total_price), 0)::DECIMAL(20,2) AS revenue
FROM in_cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
