WITH requests AS (
    SELECT request_id, worker_id, row_number() OVER (ORDER BY ts, request_id) AS turn
    FROM (SELECT DISTINCT * FROM job_requests)
    WHERE action = 'delete' AND old_processor_id = 2 AND new_processor_id = 3
), candidates AS (
    SELECT job.id AS job_id, status, dst_path, uri_body, row_number() OVER (ORDER BY job.id) AS turn
    FROM process_executions job JOIN work_location scene ON scene.id = src_product_id
    WHERE processor_id = 2
      AND src_product_id NOT IN (
          SELECT src_product_id FROM process_executions WHERE processor_id = 3)
)
SELECT job_id, request_id, worker_id, status AS old_status, $src_uri AS src_uri,
       uri_body AS old_src_uri, dst_path AS old_product_uri
FROM requests JOIN candidates USING (turn)
