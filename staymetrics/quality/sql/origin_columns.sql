-- The columns of the hand exports and their declared types.
SELECT * REPLACE (
    CASE table_name
        WHEN 'apartment_attributes' THEN table_name
        WHEN 'user_viewing' THEN 'origin_viewing'
        ELSE 'origin_' || table_name
    END AS table_name
)
FROM source_columns
