-- The latest change of each booking.
SELECT *
FROM raw_booking_updates
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, update_id DESC) = 1
