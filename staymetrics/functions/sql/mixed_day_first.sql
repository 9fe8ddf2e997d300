CASE WHEN $1 LIKE '%0000%' THEN NULL
     WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') THEN try_cast($1 AS DATE)
     WHEN regexp_full_match($1, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d?(:\d\d?)?)?')
     THEN try_strptime($1, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'])::DATE
END
