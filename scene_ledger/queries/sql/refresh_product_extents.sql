SELECT product.id, name, count(datasets.id) AS dataset_count,
       count(datasets.id) - count(cached.id) AS uncached_count,
       min(center_time) AS time_earliest, max(center_time) AS time_latest,
       count(DISTINCT region_code) AS region_count,
       min(center_time) IS DISTINCT FROM product.time_earliest
           OR max(center_time) IS DISTINCT FROM product.time_latest AS changed
FROM dataset_type product
LEFT JOIN datasets ON datasets.dataset_type_ref = product.id
LEFT JOIN dataset_spatial cached ON cached.id = datasets.id
GROUP BY product.id, name, product.time_earliest, product.time_latest
