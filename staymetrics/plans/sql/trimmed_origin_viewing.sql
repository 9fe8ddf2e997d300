-- Every row, with its text trimmed and empty text as null.
SELECT user_id, apartment_id,
       nullif(regexp_replace(
           COLUMNS(* EXCLUDE (user_id, apartment_id)),
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM origin_viewing
