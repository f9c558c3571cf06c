WITH requests AS (
    SELECT request_id, worker_id AS new_worker, ts,
           row_number() OVER (ORDER BY ts, request_id) AS turn
    FROM (SELECT DISTINCT * FROM job_requests)
    WHERE action = 'update' AND old_processor_id = 1 AND new_processor_id = 2
), candidates AS (
    SELECT id, row_number() OVER (ORDER BY id) AS turn
    FROM process_executions
    WHERE processor_id = 1 AND src_product_id IN (SELECT id FROM work_location)
      AND src_product_id NOT IN (
          SELECT src_product_id FROM process_executions WHERE processor_id = 2)
)
SELECT id,
       if(request_id IS NULL, processor_id, 2) AS processor_id,
       if(request_id IS NULL, worker_id, new_worker) AS worker_id,
       if(request_id IS NULL, action, 'update') AS action,
       src_product_id, dst_path,
       if(request_id IS NULL, status, 'running') AS status,
       if(request_id IS NULL, attempts, 1) AS attempts,
       coalesce(ts, updated_at) AS updated_at,
       request_id
FROM process_executions LEFT JOIN (FROM requests JOIN candidates USING (turn)) USING (id)
