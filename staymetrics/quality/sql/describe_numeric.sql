WITH measures AS (
    SELECT 'apartment_attributes' AS table_name, * FROM (
        SELECT COLUMNS('bathrooms|bedrooms|fee|square_feet|latitude|longitude')::DOUBLE
        FROM curated_apartment_attributes
    ) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'apartments', 'price', price FROM curated_apartments
    UNION ALL SELECT 'bookings', 'total_price', total_price FROM curated_bookings
)
SELECT table_name, column_name,
       count(value) AS value_count,
       avg(value) AS mean_value,
       stddev_samp(value) AS std_value,
       min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM source_columns LEFT JOIN measures USING (table_name, column_name)
WHERE data_type = 'int' OR data_type LIKE 'decimal%'
GROUP BY table_name, column_name
