WITH jobs AS (
    SELECT job_id, count(*) AS n, sum(strlen(message))::BIGINT AS message_bytes,
           min(ts) AS first_ts, max(ts) AS last_ts,
           bool_and((ts IS NULL OR ts < '2024-12-01') AND (
               job.id IS NULL OR status IN ('finished', 'skipped') AND updated_at < '2024-12-01'
           )) AS closed
    FROM job_log LEFT JOIN process_executions job ON job.id = job_id GROUP BY job_id
)
SELECT job_id, if(closed, 0, n) AS live_lines, if(closed, n, 0) AS archived_lines,
       message_bytes, first_ts, last_ts
FROM jobs
