CASE WHEN regexp_full_match($1, '(?s)\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?') AND $1 NOT LIKE '0000%'
     THEN try_cast(regexp_extract($1 || '-1-1', '^\d+-\d+-\d+') AS DATE)
END
