WITH requests AS (
    SELECT *, row_number() OVER (ORDER BY ts, request_id) AS turn
    FROM (SELECT DISTINCT * FROM job_requests)
    WHERE action = 'process' AND processor_id IS NOT NULL
      AND coalesce(src_pattern, 'MSIL1C') = 'MSIL1C' AND coalesce(listing, 'default') = 'default'
), candidates AS (
    SELECT *, row_number() OVER (ORDER BY $tile NULLS LAST, $acquired DESC NULLS LAST, id) AS turn
    FROM $free_scenes WHERE contains(uri_body, 'MSIL1C')
)
SELECT (SELECT coalesce(max(id), 0) FROM process_executions) + turn AS job_id,
       request_id, processor_id, worker_id,
       id AS src_product_id, $src_uri AS src_uri, ts AS start_time
FROM requests JOIN candidates USING (turn)
WHERE $power_on
