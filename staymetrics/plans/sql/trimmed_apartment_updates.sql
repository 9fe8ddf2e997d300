-- Every row, with its text trimmed and empty text as null.
SELECT update_id, id,
       nullif(regexp_replace(
           COLUMNS(* EXCLUDE (update_id, id)),
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM apartment_updates
