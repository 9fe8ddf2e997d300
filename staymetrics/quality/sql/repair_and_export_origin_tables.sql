SELECT table_name, column_name,
       count(row_no) AS row_count,
       count(row_no) - count(value) AS missing_before,
       count(row_no) - count(repaired) AS missing_after,
       count(DISTINCT repaired) AS distinct_values,
       min(repaired) AS min_value,
       max(repaired) AS max_value
FROM repaired_cells
GROUP BY table_name, column_name
