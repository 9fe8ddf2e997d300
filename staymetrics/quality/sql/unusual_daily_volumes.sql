WITH counted AS (
    SELECT 'bookings' AS table_name, booking_date AS day, count(*) AS n
    FROM raw_bookings GROUP BY ALL
    UNION ALL
    SELECT 'user_viewing', viewed_at, count(*) FROM raw_user_viewing GROUP BY ALL
), observed AS (
    SELECT table_name, day, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT table_name FROM counted)
    CROSS JOIN (SELECT DATE '2020-01-01' + step::INTEGER AS day FROM range(1096) AS steps(step))
    LEFT JOIN counted USING (table_name, day)
), compared AS (
    SELECT table_name, day AS judged_day, n AS row_count,
           quantile_disc(n, 0.5) OVER earlier AS usual_count
    FROM observed
    WINDOW earlier AS (
        PARTITION BY table_name, isodow(day) ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier >= 3
    UNION ALL
    SELECT *, 0 FROM counted WHERE day NOT BETWEEN '2020-01-01' AND '2022-12-31'
)
SELECT table_name, judged_day AS day, row_count, usual_count,
       if(row_count > usual_count, 'high', 'low') AS side
FROM compared
WHERE (row_count >= 1.5 * usual_count OR usual_count >= 1.5 * row_count)
  AND abs(sqrt(row_count) - sqrt(usual_count)) >= 2
