WITH jobs AS (
    SELECT job.id AS job_id, processor_id, status, $src_uri AS src_uri
    FROM process_executions job JOIN dataset_location scene ON scene.id = src_product_id
)
SELECT id AS log_id, src_uri, job_id, processor_id, ts, message
FROM job_log JOIN jobs USING (job_id)
WHERE src_uri IN (SELECT src_uri FROM jobs WHERE status = 'failed')
