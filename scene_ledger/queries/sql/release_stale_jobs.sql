SELECT id AS job_id, job.processor_id, job.worker_id, 'failed' AS status, attempts,
       TIMESTAMP '2025-01-01' AS finished_time,
       'Released after ' || silent_seconds || ' seconds of silence' AS err_msg, last_activity
FROM process_executions job JOIN $stale_running_jobs stale ON stale.job_id = job.id
WHERE NOT report_waiting
