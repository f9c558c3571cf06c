SELECT job.id AS job_id, worker_id, $source_path AS source_path,
       $acquired AS acquired, $tile AS tile, span.seconds AS execution_seconds,
       coalesce(printf('%02d:%02d', span.seconds // 60, span.seconds % 60), 'N/A')
           AS total_execution_time,
       status, err_msg
FROM process_executions job
JOIN dataset_location scene ON scene.id = src_product_id
LEFT JOIN $spans span ON span.job_id = job.id
