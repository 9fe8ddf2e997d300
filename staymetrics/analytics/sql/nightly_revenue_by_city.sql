WITH stays AS (
    SELECT apartment_id, checkin_date, (total_price * 100)::BIGINT AS cents,
           checkout_date - checkin_date AS nights
    FROM confirmed_bookings
    WHERE nights BETWEEN 1 AND 365 AND total_price > 0 AND total_price <> 99999999.99
), sold AS (
    SELECT apartment_id, checkin_date + earlier::INTEGER AS night,
           cents * (earlier + 1) // nights - cents * earlier // nights AS night_cents
    FROM (SELECT *, unnest(range(nights)) AS earlier FROM stays)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cityname) AS listings FROM listing_cities
)
SELECT cityname, date_trunc('month', night)::DATE AS month_start, listings,
       count(*) AS sold_nights,
       count(DISTINCT (apartment_id, night)) AS occupied_nights,
       (sum(night_cents)::DECIMAL(18,0) * 0.01)::DECIMAL(20,2) AS revenue,
       sum(night_cents) / 100 / count(*) AS per_sold_night,
       sum(night_cents) / 100 / count(DISTINCT (apartment_id, night)) AS per_occupied_night,
       sum(night_cents) / 100 / (listings * day(last_day(min(night)))) AS per_available_night
FROM sold JOIN sized USING (apartment_id)
GROUP BY cityname, month_start, listings
