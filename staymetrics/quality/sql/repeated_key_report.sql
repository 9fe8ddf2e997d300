WITH keyed AS (
    SELECT table_name, row_no,
           first(value ORDER BY column_position)::BIGINT AS key_value,
           list(value ORDER BY column_position) AS whole_row
    FROM source_cells JOIN source_columns USING (table_name, column_name)
    WHERE table_name <> 'user_viewing'
    GROUP BY table_name, row_no
), by_column AS (
    SELECT table_name, key_value, column_name, column_position,
           count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows,
           count(DISTINCT [whole_row[column_position]]) > 1 AS differs
    FROM keyed JOIN source_columns USING (table_name)
    WHERE key_value IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, key_value, row_count, distinct_rows,
       coalesce(string_agg(column_name, ',' ORDER BY column_position) FILTER (differs), '')
           AS differing_columns
FROM by_column
WHERE row_count > 1
GROUP BY table_name, key_value, row_count, distinct_rows
