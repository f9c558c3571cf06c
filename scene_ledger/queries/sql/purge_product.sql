WITH purged AS (SELECT id FROM dataset_type WHERE name = 'msi_l2a'),
doomed AS (SELECT id FROM datasets WHERE dataset_type_ref IN (FROM purged)),
deleted AS (
    SELECT 'datasets' AS table_name, id AS row_key FROM doomed
    UNION ALL
    SELECT 'dataset_location', id::VARCHAR FROM dataset_location WHERE dataset_ref IN (FROM doomed)
    UNION ALL
    SELECT 'dataset_source', dataset_ref || '>' || source_dataset_ref
    FROM dataset_source WHERE dataset_ref IN (FROM doomed) OR source_dataset_ref IN (FROM doomed)
    UNION ALL
    SELECT 'dataset_spatial', id FROM dataset_spatial WHERE dataset_type_ref IN (FROM purged)
    UNION ALL
    SELECT 'dataset_type', id::VARCHAR FROM purged
)
SELECT *, count(*) AS row_count FROM deleted GROUP BY ALL
