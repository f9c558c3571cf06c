WITH jobs AS (
    SELECT *, greatest(updated_at, (SELECT max(ts) FROM job_log WHERE job_id = job.id))
               AS last_activity
    FROM process_executions job
)
SELECT id AS job_id, processor_id, worker_id, last_activity,
       (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(last_activity)) // 1000000 AS silent_seconds,
       EXISTS (
           FROM jobs other
           WHERE other.worker_id = job.worker_id AND other.id <> job.id
             AND other.last_activity >= '2024-12-31 23:00:00'
       ) AS worker_alive,
       EXISTS (
           FROM job_reports report
           WHERE report.job_id = job.id AND report.processor_id = job.processor_id
             AND report.status IN ('finished', 'failed', 'skipped')
       ) AS report_waiting
FROM jobs job WHERE status = 'running' AND last_activity < '2024-12-31 23:00:00'
