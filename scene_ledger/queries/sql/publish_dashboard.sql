SELECT 'status' AS data_set, count(DISTINCT status) AS row_count FROM process_executions
UNION ALL
SELECT 'workers', count(DISTINCT worker_id) FROM process_executions
UNION ALL
SELECT 'products', count(*)
FROM process_executions WHERE src_product_id IN (SELECT id FROM dataset_location)
UNION ALL
SELECT 'logs', count(*) FROM job_log
UNION ALL
SELECT 'cloud_skips', count(coalesce(dc, wc, sc, cc))
FROM $cover_lines WHERE contains(message, 'Skip')
