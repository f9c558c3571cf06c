WITH judged AS (
    SELECT 'dataset_location' AS table_name, uri_scheme IS NULL OR uri_body IS NULL AS rejected
    FROM dataset_location
    UNION ALL
    SELECT 'work_location', uri_scheme IS NULL OR uri_body IS NULL FROM work_location
    UNION ALL
    SELECT 'process_executions', src_product_id NOT IN (SELECT id FROM dataset_location)
    FROM process_executions
    UNION ALL
    SELECT 'job_log', job_id NOT IN (SELECT id FROM process_executions) FROM job_log
    UNION ALL
    SELECT 'global_settings', false FROM global_settings
)
SELECT table_name,
       count(rejected) AS rows_read,
       count(*) FILTER (NOT rejected) AS rows_loaded,
       count(*) FILTER (rejected) AS rows_rejected
FROM (
    SELECT unnest([
        'dataset_location', 'work_location', 'process_executions', 'job_log', 'global_settings'
    ]) AS table_name
)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
