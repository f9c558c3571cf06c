SELECT $baseline AS baseline, status, count(*) AS job_count, count(DISTINCT $tile) AS tile_count,
       min($acquired) AS first_acquired, max($acquired) AS last_acquired
FROM process_executions JOIN dataset_location scene ON scene.id = src_product_id
GROUP BY ALL
