-- Every trimmed value of the source tables as text, nulls included.
SELECT 'apartment_attributes' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_apartment_attributes
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'apartments' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_apartments
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'bookings' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_bookings
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'user_viewing' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_user_viewing
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
