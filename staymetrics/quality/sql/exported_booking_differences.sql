WITH exported AS (
    UNPIVOT (SELECT booking_id, COLUMNS(* EXCLUDE booking_id)::VARCHAR FROM typed_origin_bookings)
    ON COLUMNS(* EXCLUDE booking_id) INTO NAME column_name VALUE copy_value
), kept AS (
    UNPIVOT (SELECT booking_id, COLUMNS(* EXCLUDE booking_id)::VARCHAR FROM curated_bookings)
    ON COLUMNS(* EXCLUDE booking_id) INTO NAME column_name VALUE kept_value
)
SELECT booking_id, column_name, copy_value, min(kept_value) AS stored_value
FROM (FROM exported EXCEPT FROM kept) LEFT JOIN kept USING (booking_id, column_name)
WHERE booking_id IN (SELECT booking_id FROM kept)
GROUP BY ALL
