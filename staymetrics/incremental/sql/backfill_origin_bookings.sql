SELECT DISTINCT * FROM usable_origin_bookings ANTI JOIN curated_bookings USING (booking_id)
