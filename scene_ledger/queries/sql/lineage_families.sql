WITH RECURSIVE links AS (
    SELECT dataset_ref AS here, source_dataset_ref AS there FROM dataset_source
    UNION
    SELECT source_dataset_ref, dataset_ref FROM dataset_source
), named(dataset_id, family_id) USING KEY (dataset_id) AS (
    SELECT id, id FROM (SELECT id FROM datasets UNION SELECT here FROM links)
    UNION ALL
    SELECT there, min(named.family_id)
    FROM named
    JOIN links ON here = named.dataset_id
    JOIN recurring.named so_far ON so_far.dataset_id = there
    WHERE named.family_id < so_far.family_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size,
       dataset_id IN (SELECT id FROM datasets) AS indexed
FROM named
