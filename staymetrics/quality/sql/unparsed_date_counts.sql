SELECT table_name, column_name,
       count(row_no) - count(value) AS missing,
       count(repaired) AS parsed,
       count(value) - count(repaired) AS unparsed,
       first(value ORDER BY frequency DESC, value)
           FILTER (value IS NOT NULL AND repaired IS NULL) AS top_unparsed
FROM (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM repaired_cells
    WHERE data_type = 'date'
)
GROUP BY table_name, column_name
