SELECT *, count(*) AS row_count
FROM (
    SELECT 'process_executions.src_product_id' AS source_column,
           src_product_id::VARCHAR AS missing_value
    FROM process_executions WHERE src_product_id NOT IN (SELECT id FROM dataset_location)
    UNION ALL
    SELECT 'job_log.job_id', job_id::VARCHAR
    FROM job_log WHERE job_id NOT IN (SELECT id FROM process_executions)
    UNION ALL
    SELECT 'datasets.dataset_type_ref', dataset_type_ref::VARCHAR
    FROM datasets WHERE dataset_type_ref NOT IN (SELECT id FROM dataset_type)
    UNION ALL
    SELECT 'dataset_location.dataset_ref', dataset_ref
    FROM dataset_location WHERE dataset_ref NOT IN (SELECT id FROM datasets)
    UNION ALL
    SELECT 'dataset_source.dataset_ref', dataset_ref
    FROM dataset_source WHERE dataset_ref NOT IN (SELECT id FROM datasets)
    UNION ALL
    SELECT 'dataset_source.source_dataset_ref', source_dataset_ref
    FROM dataset_source WHERE source_dataset_ref NOT IN (SELECT id FROM datasets)
    UNION ALL
    SELECT 'dataset_spatial.id', id FROM dataset_spatial WHERE id NOT IN (SELECT id FROM datasets)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
