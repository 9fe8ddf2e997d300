CASE WHEN regexp_full_match($1, '\d\d?/\d\d?/\d{4}') AND $1 NOT LIKE '%/0000'
     THEN try_strptime($1, '%d/%m/%Y')::DATE
END
