WITH purged AS (SELECT id FROM dataset_type WHERE name = 'msi_l2a'),
bereft AS (
    SELECT dataset_ref
    FROM dataset_source JOIN datasets ON id = source_dataset_ref
    WHERE dataset_type_ref IN (FROM purged)
), counts AS (
    SELECT dataset_type_ref AS id, count(*) AS owned,
           count(*) FILTER (datasets.id IN (FROM bereft)) AS lost
    FROM datasets GROUP BY dataset_type_ref
)
SELECT id, name,
       list_filter(derived_product_refs, lambda ref: list_contains(gone, ref) IS NOT TRUE)
           AS derived_product_refs,
       list_filter(source_product_refs, lambda ref: list_contains(gone, ref) IS NOT TRUE)
           AS source_product_refs,
       coalesce(owned, 0) AS dataset_count, coalesce(lost, 0) AS lost_source_count
FROM (SELECT *, (SELECT list(id) FROM purged) AS gone FROM dataset_type)
LEFT JOIN counts USING (id)
WHERE NOT list_contains(gone, id)
