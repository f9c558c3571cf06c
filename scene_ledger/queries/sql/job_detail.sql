WITH logs AS (
    SELECT job_id, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts,
           last(message ORDER BY ts, id) FILTER (ts IS NOT NULL) AS last_message
    FROM job_log GROUP BY job_id
)
SELECT job.id AS job_id, coalesce($product_name, 'Unknown Product') AS product_name,
       nullif(job.dst_path, '') AS dst_path,
       nullif(job.dst_path, '') || '/overview.jpg' AS overview_path,
       coalesce(lines, 0) AS line_count, first_ts, last_ts, last_message
FROM process_executions job
LEFT JOIN dataset_location scene ON scene.id = src_product_id
LEFT JOIN logs ON logs.job_id = job.id
