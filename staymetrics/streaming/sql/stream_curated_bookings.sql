SELECT * FROM curated_bookings
