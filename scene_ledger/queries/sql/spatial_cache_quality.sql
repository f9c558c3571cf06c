SELECT product.id, name, count(cached.id) AS cached_rows,
       count(cached.id) - count(center_time) AS without_time,
       count(cached.id) - count(region_code) AS without_region,
       count(cached.id) - count(datasets.id) AS orphaned_rows,
       count(*) FILTER (datasets.dataset_type_ref <> product.id) AS misfiled_rows
FROM dataset_type product
LEFT JOIN dataset_spatial cached ON cached.dataset_type_ref = product.id
LEFT JOIN datasets ON datasets.id = cached.id
GROUP BY product.id, name
