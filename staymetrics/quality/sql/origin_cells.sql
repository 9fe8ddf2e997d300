-- Every trimmed value of the hand exports as text, nulls included.
SELECT 'apartment_attributes' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_apartment_attributes
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'origin_apartments' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_origin_apartments
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'origin_bookings' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_origin_bookings
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
UNION ALL
SELECT 'origin_viewing' AS table_name, * FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM trimmed_origin_viewing
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
