WITH sizes AS (
    SELECT 'apartment_attributes' AS table_name,
           (SELECT count(*) FROM apartment_attributes) AS rows_read,
           count(*) AS distinct_rows,
           count(*) - count(pets_allowed) AS values_filled,
           (SELECT count(*) FROM curated_apartment_attributes) AS rows_written,
           (SELECT count(*) FROM curated_apartment_attributes WHERE COLUMNS(*) IS NOT NULL) AS sound
    FROM (SELECT DISTINCT * FROM trimmed_apartment_attributes)
    UNION ALL
    SELECT 'apartments' AS table_name,
           (SELECT count(*) FROM apartments) AS rows_read,
           count(*) AS distinct_rows,
           0 AS values_filled,
           (SELECT count(*) FROM curated_apartments) AS rows_written,
           (SELECT count(*) FROM curated_apartments WHERE COLUMNS(*) IS NOT NULL) AS sound
    FROM (SELECT DISTINCT * FROM trimmed_apartments)
    UNION ALL
    SELECT 'bookings' AS table_name,
           (SELECT count(*) FROM bookings) AS rows_read,
           count(*) AS distinct_rows,
           0 AS values_filled,
           (SELECT count(*) FROM curated_bookings) AS rows_written,
           (SELECT count(*) FROM curated_bookings WHERE COLUMNS(*) IS NOT NULL) AS sound
    FROM (SELECT DISTINCT * FROM trimmed_bookings)
    UNION ALL
    SELECT 'user_viewing' AS table_name,
           (SELECT count(*) FROM user_viewing) AS rows_read,
           count(*) AS distinct_rows,
           0 AS values_filled,
           (SELECT count(*) FROM curated_user_viewing) AS rows_written,
           (SELECT count(*) FROM curated_user_viewing WHERE COLUMNS(*) IS NOT NULL) AS sound
    FROM (SELECT DISTINCT * FROM trimmed_user_viewing)
)
SELECT table_name, rows_read,
       rows_read - distinct_rows AS repeats_dropped,
       values_filled,
       distinct_rows - rows_written AS incomplete_dropped,
       rows_written,
       rows_written - sound AS rows_with_failed_conversion
FROM sizes
