WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS frequency
    FROM source_cells
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(frequency), 0)::BIGINT AS value_count,
       count(value) AS unique_values,
       first(value ORDER BY frequency DESC, value) AS top_value,
       max(frequency) AS top_count
FROM source_columns LEFT JOIN counted USING (table_name, column_name)
WHERE data_type <> 'bigint'
GROUP BY table_name, column_name
