WITH winners AS (
    SELECT job_id AS id, report.status AS outcome, message, report.dst_path AS new_path, ts
    FROM job_reports report
    JOIN process_executions job ON job.id = job_id AND job.processor_id = report.processor_id
    WHERE job.status = 'running' AND report.status IN ('finished', 'failed', 'skipped')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ts, seq) = 1
)
SELECT id, processor_id, worker_id, action, src_product_id,
       if(outcome = 'finished', new_path, dst_path) AS dst_path,
       coalesce(outcome, status) AS status,
       attempts, start_time,
       coalesce(ts, finished_time) AS finished_time,
       coalesce(ts, updated_at) AS updated_at,
       if(outcome <> 'finished', message, err_msg) AS err_msg
FROM process_executions LEFT JOIN winners USING (id)
WHERE (outcome = 'finished' AND action = 'delete') IS NOT TRUE
