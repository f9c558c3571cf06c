WITH requests AS (
    SELECT *, row_number() OVER (ORDER BY request_id) AS turn
    FROM (SELECT DISTINCT * FROM job_requests)
    WHERE action = 'process' AND processor_id IS NOT NULL
      AND coalesce(src_pattern, 'MSIL1C') = 'MSIL1C' AND coalesce(listing, 'default') = 'default'
), candidates AS (
    SELECT id, row_number() OVER (ORDER BY $tile NULLS LAST, $acquired DESC NULLS LAST, id) AS place
    FROM $free_scenes WHERE contains(uri_body, 'MSIL1C') AND $power_on
)
SELECT request_id, worker_id,
       (SELECT coalesce(max(id), 0) FROM process_executions) + place AS job_id,
       id AS src_product_id
FROM requests LEFT JOIN candidates ON place = turn
