WITH last_lines AS (
    SELECT job_id, id AS log_id, ts AS logged_at,
           if(starts_with(message, 'Final'), lower(split_part(message, ' ', 5)), 'running')
               AS meaning
    FROM job_log
    WHERE ts IS NOT NULL
      AND (regexp_full_match(message, 'Final status set to (FINISHED|FAILED|SKIPPED)')
           OR starts_with(message, 'Retrying job.') OR starts_with(message, 'Update started from '))
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, id DESC) = 1
)
SELECT id AS job_id, status AS ledger_status, coalesce(meaning, 'running') AS logged_status,
       log_id, logged_at
FROM process_executions LEFT JOIN last_lines ON last_lines.job_id = id
WHERE status NOT IN ('canceled', logged_status)
