-- Every row, with its text trimmed and empty text as null.
SELECT update_id, batch_date, changed_at, booking_id, user_id, apartment_id,
       nullif(regexp_replace(
           COLUMNS(* EXCLUDE (update_id, batch_date, changed_at, booking_id, user_id, apartment_id)),
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM booking_updates
