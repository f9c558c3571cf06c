SELECT worker_id, max(ts) AS last_log_time, last(job_id ORDER BY ts, line.id) AS last_job_id,
       count(*) AS line_count
FROM job_log line JOIN process_executions job ON job.id = job_id
WHERE ts IS NOT NULL AND worker_id IS NOT NULL
GROUP BY worker_id
