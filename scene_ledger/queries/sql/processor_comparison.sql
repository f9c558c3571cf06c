SELECT a.processor_id AS processor_a, b.processor_id AS processor_b,
       a.status AS status_a, b.status AS status_b, count(*) AS scene_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.processor_id, b.processor_id) AS pair_share,
       min(a.src_product_id) AS example_scene
FROM process_executions a
JOIN process_executions b ON a.src_product_id = b.src_product_id AND a.processor_id < b.processor_id
GROUP BY 1, 2, 3, 4
