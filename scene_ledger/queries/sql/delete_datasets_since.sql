WITH doomed AS (FROM datasets WHERE added >= '2024-12-01'),
affected AS (
    SELECT 'datasets' AS table_name, id AS row_key FROM doomed
    UNION ALL
    SELECT 'dataset_location', id::VARCHAR
    FROM dataset_location WHERE dataset_ref IN (SELECT id FROM doomed)
    UNION ALL
    SELECT 'dataset_source', dataset_ref || '>' || source_dataset_ref
    FROM dataset_source
    WHERE dataset_ref IN (SELECT id FROM doomed) OR source_dataset_ref IN (SELECT id FROM doomed)
    UNION ALL
    SELECT 'dataset_spatial', id FROM dataset_spatial WHERE id IN (SELECT id FROM doomed)
    UNION ALL
    SELECT 'dataset_type', id::VARCHAR
    FROM dataset_type WHERE id IN (SELECT dataset_type_ref FROM doomed)
)
SELECT *, if(table_name = 'dataset_type', 'blanked', 'deleted') AS effect, count(*) AS row_count
FROM affected GROUP BY ALL
