-- The distinct complete rows, typed.
SELECT * REPLACE (
    try_cast(whole_part(bathrooms) AS INTEGER) AS bathrooms,
    try_cast(whole_part(bedrooms) AS INTEGER) AS bedrooms,
    try_cast(number_text(fee) AS DECIMAL(10,2)) AS fee,
    try_cast(whole_part(square_feet) AS INTEGER) AS square_feet,
    try_cast(number_text(latitude) AS DECIMAL(10,8)) AS latitude,
    try_cast(number_text(longitude) AS DECIMAL(11,8)) AS longitude,
    coalesce(pets_allowed, 'False') AS pets_allowed
)
FROM (
    SELECT DISTINCT * FROM trimmed_apartment_attributes
    WHERE COLUMNS(* EXCLUDE pets_allowed) IS NOT NULL
)
