SELECT job.id AS job_id, worker_id, uri_scheme || ':' || uri_body AS l1c_source,
       row_number() OVER (PARTITION BY worker_id ORDER BY updated_at DESC, job.id) AS recency,
       CASE WHEN status = 'finished'
            THEN row_number() OVER (PARTITION BY worker_id, status ORDER BY updated_at DESC, job.id)
       END AS finished_recency
FROM process_executions job JOIN dataset_location scene ON scene.id = src_product_id
WHERE worker_id IS NOT NULL
