WITH enabled AS (
    SELECT DISTINCT try_cast(entry ->> 'id' AS BIGINT) AS id
    FROM $registry
    WHERE json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
      AND (entry -> 'enabled')::VARCHAR = 'true'
), wanted AS (
    SELECT unnest((SELECT list(id) FROM enabled)) AS processor_id,
           id AS src_product_id, $src_uri AS src_uri
    FROM work_location WHERE contains(uri_body, 'MSIL1C')
)
SELECT *, src_product_id IN (SELECT src_product_id FROM process_executions) AS taken_by_others
FROM wanted ANTI JOIN process_executions USING (processor_id, src_product_id)
