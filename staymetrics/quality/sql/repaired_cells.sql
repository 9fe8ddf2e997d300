-- Every value of the repaired columns, before and after. A column without rows has no row_no.
SELECT table_name, column_name, data_type, row_no, value,
       CASE
           WHEN row_no IS NULL THEN NULL
           WHEN column_name = 'pets_allowed' THEN coalesce(value, 'False')
           WHEN table_name = 'origin_apartments' THEN strict_day_first(value)::VARCHAR
           ELSE mixed_day_first(value)::VARCHAR
       END AS repaired
FROM origin_columns LEFT JOIN origin_cells USING (table_name, column_name)
WHERE data_type = 'date' OR column_name = 'pets_allowed'
