WITH children AS (
    SELECT 'bookings' AS child_table, apartment_id, count(*) AS child_rows
    FROM curated_bookings GROUP BY apartment_id
    UNION ALL
    SELECT 'user_viewing', apartment_id, count(*) FROM curated_user_viewing GROUP BY apartment_id
)
SELECT child_table, 'apartments' AS parent_table, apartment_id, child_rows,
       if(apartment_id IN (SELECT id FROM apartments), 'dropped', 'unknown') AS cause
FROM children ANTI JOIN curated_apartments ON id = apartment_id
UNION ALL
SELECT child_table, 'apartment_attributes', apartment_id, child_rows,
       if(apartment_id IN (SELECT id FROM apartment_attributes), 'dropped', 'unknown')
FROM children ANTI JOIN curated_apartment_attributes ON id = apartment_id
