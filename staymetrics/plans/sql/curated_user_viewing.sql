-- The distinct complete rows, typed.
SELECT * REPLACE (
    year_first_date(viewed_at) AS viewed_at
)
FROM (
    SELECT DISTINCT * FROM trimmed_user_viewing
    WHERE COLUMNS(*) IS NOT NULL
)
