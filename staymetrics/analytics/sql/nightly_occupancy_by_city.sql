WITH sized AS (SELECT *, count(*) OVER (PARTITION BY cityname) AS listings FROM listing_cities)
SELECT cityname, date_trunc('month', night)::DATE AS month_start,
       count(*) AS occupied_nights,
       listings,
       count(*) / (listings * day(last_day(min(night)))) AS occupancy
FROM occupied_nights JOIN sized USING (apartment_id)
GROUP BY cityname, month_start, listings
