-- Each night on which a listing is occupied, once.
SELECT DISTINCT apartment_id,
       checkin_date + unnest(range(checkout_date - checkin_date))::INTEGER AS night
FROM confirmed_bookings
WHERE checkout_date - checkin_date BETWEEN 1 AND 365
