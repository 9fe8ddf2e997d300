WITH files AS (
    SELECT file_id, names,
           ['booking_id', 'user_id', 'apartment_id', 'booking_date', 'checkin_date',
            'checkout_date', 'total_price', 'booking_status'] AS expected,
           count(*) FILTER (kind = 'blank') AS blank_lines,
           count(*) FILTER (kind = 'good') AS good_lines,
           count(*) FILTER (kind = 'malformed') AS malformed_lines
    FROM judged_file_lines
    GROUP BY file_id, names
), compared AS (
    SELECT *,
           list_sort([n FOR n IN expected IF NOT list_contains(names, n)]) AS missing,
           list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)])) AS extra
    FROM files
)
SELECT file_id,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns,
       names = expected AS header_exact,
       blank_lines, good_lines, malformed_lines
FROM compared
