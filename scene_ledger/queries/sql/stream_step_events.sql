SELECT log_id, job_id, processor_id, worker_id, ts, step, outcome, seconds
FROM $step_lines LEFT JOIN process_executions ON id = job_id
