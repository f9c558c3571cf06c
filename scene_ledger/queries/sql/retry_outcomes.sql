WITH counts AS (
    SELECT processor_id, coalesce(attempts, 0) AS attempts, count(*) AS job_count,
           count(*) FILTER (status = 'finished') AS finished_jobs,
           count(*) FILTER (status = 'failed') AS failed_jobs
    FROM process_executions GROUP BY 1, 2
)
SELECT *,
       sum(job_count) OVER (PARTITION BY processor_id ORDER BY attempts DESC)::BIGINT
           AS reached_jobs,
       finished_jobs / reached_jobs AS success_rate,
       if(attempts >= 3, failed_jobs, 0) AS exhausted_jobs
FROM counts
