SELECT job.id AS job_id, $label AS label, $acquired AS acquired, $tile AS tile,
       span.seconds AS execution_seconds, coalesce(err_msg, '') AS err_msg
FROM process_executions job
JOIN (SELECT *, $source_path AS source_path FROM dataset_location) scene
    ON scene.id = src_product_id
LEFT JOIN $spans span ON span.job_id = job.id
WHERE worker_id = 'std-resident-0' AND status = 'failed'
