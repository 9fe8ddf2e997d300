SELECT table_name, column_name, value AS failed_text, count(*) AS occurrences
FROM source_cells JOIN source_columns USING (table_name, column_name)
WHERE value IS NOT NULL AND CASE data_type
    WHEN 'date' THEN year_first_date(value) IS NULL
    WHEN 'int' THEN try_cast(whole_part(value) AS INTEGER) IS NULL
    WHEN 'decimal(10,2)' THEN try_cast(number_text(value) AS DECIMAL(10,2)) IS NULL
    WHEN 'decimal(10,8)' THEN try_cast(number_text(value) AS DECIMAL(10,8)) IS NULL
    WHEN 'decimal(11,8)' THEN try_cast(number_text(value) AS DECIMAL(11,8)) IS NULL
END
GROUP BY ALL
