-- Quarters and eighths of whole cents are exact in floating point.
WITH listings AS (
    SELECT id, cityname, price, (price * 100)::DOUBLE AS cents
    FROM listing_prices JOIN listing_cities ON id = apartment_id
    WHERE price IS NOT NULL
), quartiles AS (
    SELECT cityname, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM listings
    GROUP BY cityname
)
SELECT id, cityname, price, low / 100 AS q1, high / 100 AS q3,
       CASE
           WHEN cents < low - 1.5 * (high - low) THEN 'low'
           WHEN cents > high + 1.5 * (high - low) THEN 'high'
       END AS side
FROM listings JOIN quartiles USING (cityname)
WHERE side IS NOT NULL
