-- The columns of the source tables and their declared types.
SELECT * FROM (VALUES
    ('apartment_attributes', 'id', 1, 'bigint'),
    ('apartment_attributes', 'bathrooms', 2, 'int'),
    ('apartment_attributes', 'bedrooms', 3, 'int'),
    ('apartment_attributes', 'fee', 4, 'decimal(10,2)'),
    ('apartment_attributes', 'square_feet', 5, 'int'),
    ('apartment_attributes', 'latitude', 6, 'decimal(10,8)'),
    ('apartment_attributes', 'longitude', 7, 'decimal(11,8)'),
    ('apartment_attributes', 'pets_allowed', 8, 'string'),
    ('apartment_attributes', 'cityname', 9, 'string'),
    ('apartment_attributes', 'address', 10, 'string'),
    ('apartment_attributes', 'description', 11, 'string'),
    ('apartments', 'id', 1, 'bigint'),
    ('apartments', 'title', 2, 'string'),
    ('apartments', 'price', 3, 'decimal(10,2)'),
    ('apartments', 'is_active', 4, 'string'),
    ('apartments', 'listing_created_on', 5, 'date'),
    ('apartments', 'last_modified_timestamp', 6, 'date'),
    ('bookings', 'booking_id', 1, 'bigint'),
    ('bookings', 'user_id', 2, 'bigint'),
    ('bookings', 'apartment_id', 3, 'bigint'),
    ('bookings', 'booking_date', 4, 'date'),
    ('bookings', 'checkin_date', 5, 'date'),
    ('bookings', 'checkout_date', 6, 'date'),
    ('bookings', 'total_price', 7, 'decimal(10,2)'),
    ('bookings', 'booking_status', 8, 'string'),
    ('user_viewing', 'user_id', 1, 'bigint'),
    ('user_viewing', 'apartment_id', 2, 'bigint'),
    ('user_viewing', 'viewed_at', 3, 'date')
) declared(table_name, column_name, column_position, data_type)
