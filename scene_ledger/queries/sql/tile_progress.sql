WITH scenes AS (
    SELECT scene.id, $tile AS tile, $acquired AS acquired,
           CASE WHEN bool_or(status = 'finished') THEN 'finished'
                WHEN bool_or(status = 'running') THEN 'running'
                WHEN bool_or(status = 'skipped') THEN 'skipped'
                WHEN count(status) > 0 THEN 'stopped' ELSE 'unprocessed' END AS state
    FROM dataset_location scene LEFT JOIN process_executions ON scene.id = src_product_id
    GROUP BY scene.id, uri_body
)
SELECT tile, date_trunc('month', acquired)::DATE AS acquired_month, count(*) AS scene_count,
       count(*) FILTER (id IN (SELECT id FROM work_location)) AS in_work,
       count(*) FILTER (state = 'finished') AS finished,
       count(*) FILTER (state = 'running') AS running,
       count(*) FILTER (state = 'skipped') AS skipped,
       count(*) FILTER (state = 'stopped') AS stopped,
       count(*) FILTER (state = 'unprocessed') AS unprocessed
FROM scenes WHERE tile IS NOT NULL AND acquired IS NOT NULL
GROUP BY tile, acquired_month
