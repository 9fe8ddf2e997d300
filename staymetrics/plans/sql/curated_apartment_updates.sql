-- The distinct complete rows, typed.
SELECT * REPLACE (
    try_cast(number_text(price) AS DECIMAL(10,2)) AS price,
    year_first_date(listing_created_on) AS listing_created_on,
    year_first_date(last_modified_timestamp) AS last_modified_timestamp
)
FROM (
    SELECT DISTINCT * FROM trimmed_apartment_updates
    WHERE COLUMNS(*) IS NOT NULL
)
