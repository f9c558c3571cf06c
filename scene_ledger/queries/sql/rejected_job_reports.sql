WITH checked AS (
    SELECT report.*,
           CASE WHEN (report.status IN ('finished', 'failed', 'skipped')) IS NOT TRUE
                    THEN 'invalid_status'
                WHEN job.id IS NULL THEN 'unknown_job'
                WHEN report.processor_id IS DISTINCT FROM job.processor_id THEN 'wrong_processor'
                WHEN job.status <> 'running' THEN 'not_running' END AS fault
    FROM (SELECT DISTINCT * FROM job_reports) report
    LEFT JOIN process_executions job ON job.id = job_id
)
SELECT seq, job_id, processor_id, status, ts, coalesce(fault, 'superseded') AS reason,
       CASE WHEN fault IS NULL
            THEN first_value(seq) OVER (PARTITION BY job_id, fault ORDER BY ts, seq)
       END AS winning_seq
FROM checked
QUALIFY winning_seq IS DISTINCT FROM seq
