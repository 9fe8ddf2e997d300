SELECT booking_id, user_id, apartment_id, booking_date, total_price, booking_status,
       cityname, bedrooms, pets_allowed
FROM curated_bookings JOIN curated_apartment_attributes ON id = apartment_id
