WITH RECURSIVE reached(dataset_id, hops, origin_id) USING KEY (dataset_id) AS (
    SELECT id, 0, id
    FROM datasets WHERE dataset_type_ref IN (SELECT id FROM dataset_type WHERE name = 'msi_l2a')
    UNION ALL
    SELECT dataset_ref, min(hops) + 1, min(origin_id)
    FROM reached JOIN dataset_source ON source_dataset_ref = dataset_id
    WHERE dataset_ref NOT IN (SELECT dataset_id FROM recurring.reached)
    GROUP BY dataset_ref
)
SELECT dataset_id, hops, origin_id, dataset_type_ref
FROM reached LEFT JOIN datasets ON id = dataset_id
WHERE hops > 0
