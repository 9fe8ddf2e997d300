SELECT * REPLACE (
    strict_day_first(listing_created_on)::VARCHAR AS listing_created_on,
    strict_day_first(last_modified_timestamp)::VARCHAR AS last_modified_timestamp
)
FROM trimmed_origin_apartments
