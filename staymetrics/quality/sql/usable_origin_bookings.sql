-- The hand-exported bookings in which every value can be read.
SELECT * FROM typed_origin_bookings WHERE COLUMNS(*) IS NOT NULL
