WITH unquoted AS (
    SELECT file_id, line_no, names,
           [CASE WHEN f LIKE '"%' THEN regexp_replace(f[2:-2], '(?s)\\(.)', '\1', 'g') ELSE f END
            FOR f IN fields] AS texts,
           [nullif(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
            FOR t IN texts] AS trimmed
    FROM judged_file_lines
    WHERE kind = 'good'
), named AS (
    SELECT file_id, line_no,
           trimmed[list_position(names, 'booking_id')] AS booking_id,
           trimmed[list_position(names, 'user_id')] AS user_id,
           trimmed[list_position(names, 'apartment_id')] AS apartment_id,
           trimmed[list_position(names, 'booking_date')] AS booking_date,
           trimmed[list_position(names, 'checkin_date')] AS checkin_date,
           trimmed[list_position(names, 'checkout_date')] AS checkout_date,
           trimmed[list_position(names, 'total_price')] AS total_price,
           trimmed[list_position(names, 'booking_status')] AS booking_status,
           trimmed[list_position(names, 'guest_note')] AS guest_note
    FROM unquoted
)
SELECT * REPLACE (
    try_cast(whole_part(booking_id) AS BIGINT) AS booking_id,
    try_cast(whole_part(user_id) AS BIGINT) AS user_id,
    try_cast(whole_part(apartment_id) AS BIGINT) AS apartment_id,
    year_first_date(booking_date) AS booking_date,
    year_first_date(checkin_date) AS checkin_date,
    year_first_date(checkout_date) AS checkout_date,
    try_cast(number_text(total_price) AS DECIMAL(10,2)) AS total_price
)
FROM named
