SELECT table_name, column_name,
       count(*) - count(value) AS missing,
       missing / count(*) AS missing_share,
       count(*) FILTER (value IS NULL AND gaps = 1) AS only_gap_rows
FROM (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY table_name, row_no) AS gaps
    FROM source_cells
)
GROUP BY table_name, column_name
HAVING missing > 0
