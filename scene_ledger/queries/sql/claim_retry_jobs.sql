WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY processor_id ORDER BY ts, request_id) AS turn
    FROM (SELECT DISTINCT * FROM job_requests) WHERE action = 'retry'
), candidates AS (
    SELECT job.id AS job_id, processor_id, worker_id AS old_worker, uri_body,
           coalesce(attempts, 0) + 1 AS attempt,
           row_number() OVER (PARTITION BY processor_id ORDER BY attempts NULLS LAST, job.id)
               AS turn
    FROM process_executions job JOIN work_location scene ON scene.id = src_product_id
    WHERE status = 'failed'
)
SELECT job_id, request_id, processor_id, worker_id,
       attempt AS attempts, ts AS updated_at, $src_uri AS src_uri,
       concat('Retrying job. Old worker ID: ', old_worker, ', new worker ID: ', worker_id,
              ', attempt: ', attempt) AS log_message
FROM requests JOIN candidates USING (processor_id, turn)
