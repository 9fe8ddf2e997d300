WITH cells AS (
    SELECT table_name, column_name, row_no, value,
           CASE WHEN data_type IN ('string', 'date') THEN 'text' ELSE 'numeric' END AS kind,
           CASE WHEN kind = 'text' THEN value END AS text,
           nullif(count(text) OVER (PARTITION BY table_name, column_name, value), 0) AS frequency,
           CASE data_type
               WHEN 'bigint' THEN value::DOUBLE
               WHEN 'int' THEN try_cast(whole_part(value) AS INTEGER)
               WHEN 'decimal(10,2)' THEN try_cast(number_text(value) AS DECIMAL(10,2))
               WHEN 'decimal(10,8)' THEN try_cast(number_text(value) AS DECIMAL(10,8))
               WHEN 'decimal(11,8)' THEN try_cast(number_text(value) AS DECIMAL(11,8))
           END AS number
    FROM origin_columns LEFT JOIN origin_cells USING (table_name, column_name)
)
SELECT table_name, column_name, kind,
       count(row_no) AS row_count,
       count(row_no) - count(value) AS missing,
       CASE WHEN kind = 'text' THEN count(DISTINCT text) END AS unique_values,
       first(text ORDER BY frequency DESC NULLS LAST, text) AS top_value,
       max(frequency) AS top_count,
       avg(number) AS mean_value,
       stddev_samp(number) AS std_value,
       min(number) AS min_value,
       quantile_cont(number, 0.25) AS p25,
       quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75,
       max(number) AS max_value
FROM cells
GROUP BY table_name, column_name, kind
