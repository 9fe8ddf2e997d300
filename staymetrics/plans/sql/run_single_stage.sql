WITH calls(call_no, stage, status) AS (
    VALUES (1, 'presentation', 'missing_input'), (2, 'extract', 'done'), (3, 'curated', 'done'),
           (4, 'presentation', 'done'), (5, 'raw_data', 'done'), (6, 'presentation', 'done')
), layers AS (
    SELECT replace(layer, 'archive', 'extract') AS layer, sum(row_count)::BIGINT AS total
    FROM run_batch_workflow GROUP BY ALL
), written AS (
    SELECT stage AS layer, min(call_no) AS since FROM calls WHERE status = 'done' GROUP BY ALL
)
SELECT call_no, layer, stage, status, if(call_no >= since, total, NULL) AS stored_rows
FROM calls CROSS JOIN (layers JOIN written USING (layer))
