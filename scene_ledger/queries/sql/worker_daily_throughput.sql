WITH daily AS (
    SELECT worker_id, finished_time::DATE AS work_date,
           count(*) FILTER (status = 'finished') AS finished_jobs,
           count(*) FILTER (status = 'failed') AS failed_jobs,
           count(*) FILTER (status = 'skipped') AS skipped_jobs
    FROM process_executions WHERE status IN ('finished', 'failed', 'skipped') GROUP BY ALL
)
SELECT today.*,
       sum(past.finished_jobs + past.failed_jobs + past.skipped_jobs)::BIGINT AS week_jobs,
       sum(past.failed_jobs) / week_jobs AS week_failure_rate
FROM daily today
JOIN daily past ON past.worker_id = today.worker_id
    AND past.work_date BETWEEN today.work_date - 6 AND today.work_date
GROUP BY 1, 2, 3, 4, 5
