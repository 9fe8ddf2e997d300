WITH listings AS (
    FROM positioned_attributes
    WHERE bedrooms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude, bedrooms) = 1
), distances AS (
    SELECT own.id, other.id AS comparable_id,
           round(2 * 6371000 * asin(sqrt(
               pow(sin(radians(own.latitude - other.latitude) / 2), 2)
               + cos(radians(own.latitude)) * cos(radians(other.latitude))
               * pow(sin(radians(own.longitude - other.longitude) / 2), 2)
           )))::INTEGER AS distance_m
    FROM listings own JOIN listings other
      ON own.bedrooms = other.bedrooms AND own.id <> other.id
     AND other.latitude BETWEEN own.latitude - 0.01 AND own.latitude + 0.01
)
SELECT distances.id,
       (row_number() OVER (PARTITION BY distances.id ORDER BY distance_m, comparable_id))::INTEGER
           AS place,
       comparable_id, distance_m, price AS comparable_price
FROM distances LEFT JOIN listing_prices ON listing_prices.id = comparable_id
WHERE distance_m <= 1000
QUALIFY place <= 5
