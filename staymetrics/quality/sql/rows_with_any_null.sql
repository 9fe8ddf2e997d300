SELECT *, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN title IS NULL THEN 'title' END,
    CASE WHEN price IS NULL THEN 'price' END,
    CASE WHEN is_active IS NULL THEN 'is_active' END,
    CASE WHEN listing_created_on IS NULL THEN 'listing_created_on' END,
    CASE WHEN last_modified_timestamp IS NULL THEN 'last_modified_timestamp' END
) AS null_columns
FROM normalize_listing_dates
WHERE null_columns <> ''
