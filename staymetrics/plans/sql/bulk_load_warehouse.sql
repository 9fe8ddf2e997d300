WITH described(table_name, whole, cells, texts) AS (
    SELECT 'apartment_attributes', t::JSON, json_extract(t::JSON, '$.*'),
           concat(pets_allowed, cityname, address, description)
    FROM raw_apartment_attributes t
    UNION ALL
    SELECT 'apartments', t::JSON, json_extract(t::JSON, '$.*'), concat(title, is_active)
    FROM raw_apartments t
    UNION ALL
    SELECT 'bookings', t::JSON, json_extract(t::JSON, '$.*'), booking_status FROM raw_bookings t
    UNION ALL
    SELECT 'user_viewing', t::JSON, json_extract(t::JSON, '$.*'), '' FROM raw_user_viewing t
)
SELECT warehouse_format, table_name, count(whole) AS staged_rows, 0::BIGINT AS rows_at_stop,
       count(whole) AS loaded_rows, count(DISTINCT whole) AS distinct_rows,
       coalesce(sum(len([cell FOR cell IN cells IF cell = 'null'])), 0)::BIGINT AS null_cells,
       coalesce(sum(length(texts)), 0)::BIGINT AS text_length
FROM unnest(['parquet', 'orc']) AS formats(warehouse_format)
CROSS JOIN unnest(['apartment_attributes', 'apartments', 'bookings', 'user_viewing']) AS n(table_name)
LEFT JOIN described USING (table_name)
GROUP BY ALL
