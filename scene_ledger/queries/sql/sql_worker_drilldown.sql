WITH workers AS (
    SELECT worker_id, row_number() OVER (ORDER BY last_seen DESC, worker_id) AS worker_rank,
           last_seen
    FROM $workers_overview
), products AS (
    SELECT worker_id, job.id AS job_id, status, uri_scheme || ':' || uri_body AS l1c_source,
           row_number() OVER (PARTITION BY worker_id ORDER BY updated_at DESC, job.id) AS place
    FROM process_executions job JOIN dataset_location scene ON scene.id = job.src_product_id
)
SELECT workers.*, coalesce(place, 0) AS product_rank, job_id, status, l1c_source
FROM workers LEFT JOIN products USING (worker_id)
