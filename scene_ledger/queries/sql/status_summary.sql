SELECT status,
       list_position(['running', 'canceled', 'failed', 'finished', 'skipped'], status)
           AS status_order,
       count(*) AS job_count
FROM process_executions GROUP BY status
