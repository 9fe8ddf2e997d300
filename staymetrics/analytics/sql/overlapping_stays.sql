WITH stays AS (
    SELECT DISTINCT booking_id, apartment_id, checkin_date, checkout_date
    FROM confirmed_bookings
    WHERE checkout_date > checkin_date
)
SELECT own.*, count(*) - 1 AS overlap_count
FROM stays own JOIN stays other
  ON own.apartment_id = other.apartment_id
 AND own.checkin_date < other.checkout_date AND other.checkin_date < own.checkout_date
GROUP BY ALL
HAVING count(*) > 1
