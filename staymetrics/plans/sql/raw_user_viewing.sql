-- Every row, typed.
SELECT * REPLACE (
    year_first_date(viewed_at) AS viewed_at
)
FROM trimmed_user_viewing
