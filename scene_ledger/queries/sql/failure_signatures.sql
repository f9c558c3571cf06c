WITH failed AS (
    SELECT *, translate(split_part(coalesce(err_msg, ''), chr(10), 1),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM process_executions WHERE status = 'failed'
)
SELECT trim(regexp_replace(regexp_replace(lowered, '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ')
           AS signature,
       count(*) AS job_count, count(DISTINCT worker_id) AS worker_count,
       min(updated_at) AS first_seen, max(updated_at) AS last_seen, min(id) AS example_job_id
FROM failed GROUP BY ALL
