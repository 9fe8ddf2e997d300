WITH kinds AS (
    SELECT table_name, column_name, column_position,
           CASE
               WHEN regexp_full_match(value, '[+-]?\d+') THEN 'whole'
               WHEN number_text(value) IS NOT NULL THEN 'fractional'
               WHEN lower(value) IN ('true', 'false') THEN 'boolean'
               WHEN value IS NOT NULL THEN 'other'
           END AS kind
    FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
)
SELECT table_name, column_name, column_position,
       count(kind) AS non_null_count,
       count(*) FILTER (kind = 'whole') AS whole_values,
       count(*) FILTER (kind = 'fractional') AS fractional_values,
       count(*) FILTER (kind = 'boolean') AS boolean_values,
       count(*) FILTER (kind = 'other') AS other_values,
       CASE non_null_count
           WHEN 0 THEN 'empty'
           WHEN whole_values THEN 'integer'
           WHEN whole_values + fractional_values THEN 'float'
           WHEN boolean_values THEN 'boolean'
           ELSE 'text'
       END AS inferred_type
FROM kinds
GROUP BY table_name, column_name, column_position
