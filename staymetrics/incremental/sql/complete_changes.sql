-- The changes that add a row: they are no deletes, and have all eight booking columns.
SELECT update_id
FROM trimmed_booking_updates
WHERE change_kind IS DISTINCT FROM 'delete' AND COLUMNS(* EXCLUDE change_kind) IS NOT NULL
