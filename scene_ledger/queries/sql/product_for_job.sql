SELECT DISTINCT job_id, $product_name AS product_name, uri_body IS NOT NULL AS found
FROM job_reports
LEFT JOIN process_executions job ON job.id = job_id
LEFT JOIN dataset_location scene ON scene.id = src_product_id
WHERE job_id IS NOT NULL
