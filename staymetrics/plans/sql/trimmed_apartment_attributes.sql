-- Every row, with its text trimmed and empty text as null.
SELECT id,
       nullif(regexp_replace(
           COLUMNS(* EXCLUDE (id)),
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM apartment_attributes
