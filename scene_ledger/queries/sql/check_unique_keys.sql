SELECT *, count(*) AS row_count
FROM (
    SELECT 'process_executions' AS table_name,
           processor_id::VARCHAR AS key_1, src_product_id::VARCHAR AS key_2
    FROM process_executions
    UNION ALL SELECT 'dataset_location', uri_scheme, uri_body FROM dataset_location
    UNION ALL SELECT 'dataset_source', dataset_ref, source_dataset_ref FROM dataset_source
    UNION ALL SELECT 'job_reports', seq::VARCHAR, '' FROM job_reports
    UNION ALL SELECT 'job_requests', request_id::VARCHAR, '' FROM job_requests
    UNION ALL SELECT 'tile_grid', name, '' FROM tile_grid
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
