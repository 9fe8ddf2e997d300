SELECT * FROM curated_bookings WHERE booking_status = 'confirmed'
