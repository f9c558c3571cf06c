SELECT id, name,
       (SELECT count(*) FROM datasets WHERE dataset_type_ref = product.id) AS dataset_rows,
       (SELECT count(*) FROM dataset_location JOIN datasets ON datasets.id = dataset_ref
        WHERE dataset_type_ref = product.id) AS location_rows,
       (SELECT count(*) FROM dataset_source
        LEFT JOIN datasets made ON made.id = dataset_ref
        LEFT JOIN datasets used ON used.id = source_dataset_ref
        WHERE product.id IN (made.dataset_type_ref, used.dataset_type_ref)) AS lineage_rows,
       (SELECT count(*) FROM dataset_spatial WHERE dataset_type_ref = product.id) AS spatial_rows,
       coalesce(len(cache_rows), 0) AS cache_entries,
       (SELECT count(*) FROM process_executions
        JOIN dataset_location scene ON scene.id = src_product_id
        JOIN datasets ON datasets.id = dataset_ref
        WHERE dataset_type_ref = product.id) AS orphaned_jobs
FROM dataset_type product
