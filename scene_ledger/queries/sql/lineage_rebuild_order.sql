WITH RECURSIVE edges AS (
    SELECT DISTINCT * FROM dataset_source WHERE dataset_ref <> source_dataset_ref
), nodes AS (
    SELECT id AS dataset_id FROM datasets
    UNION SELECT dataset_ref FROM dataset_source
    UNION SELECT source_dataset_ref FROM dataset_source
), waves(dataset_id, wave) USING KEY (dataset_id) AS (
    SELECT dataset_id, 0 FROM nodes WHERE dataset_id NOT IN (SELECT dataset_ref FROM edges)
    UNION ALL
    SELECT dataset_ref, max(wave) + 1
    FROM edges LEFT JOIN recurring.waves ON dataset_id = source_dataset_ref
    WHERE dataset_ref IN (
        SELECT dataset_ref FROM edges JOIN waves ON dataset_id = source_dataset_ref)
    GROUP BY dataset_ref HAVING count(wave) = count(*)
)
SELECT dataset_id, (SELECT count(*) FROM edges WHERE dataset_ref = dataset_id) AS source_count,
       wave, wave IS NULL AS blocked
FROM nodes LEFT JOIN waves USING (dataset_id)
