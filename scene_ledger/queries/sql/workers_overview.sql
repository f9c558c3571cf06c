SELECT worker_id, count(*) AS total_jobs,
       count(*) FILTER (status = 'running') AS running_jobs,
       count(*) FILTER (status = 'finished') AS finished_jobs,
       count(*) FILTER (status = 'failed') AS failed_jobs,
       count(*) FILTER (status = 'skipped') AS skipped_jobs,
       max(greatest(updated_at, (SELECT max(ts) FROM job_log WHERE job_id = job.id))) AS last_seen
FROM process_executions job
WHERE worker_id IS NOT NULL
GROUP BY worker_id
