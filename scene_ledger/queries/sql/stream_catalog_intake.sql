WITH scenes AS (
    SELECT id, uri_body, false AS inserted FROM work_location
    UNION ALL
    SELECT id, uri_body, true FROM dataset_location ANTI JOIN work_location USING (id)
)
SELECT $tile AS tile, count(*) AS scene_count, count(*) FILTER (inserted) AS inserted_count,
       count(*) FILTER (id NOT IN (SELECT src_product_id FROM process_executions)) AS backlog,
       max($acquired) AS newest_acquired
FROM scenes WHERE contains(uri_body, 'MSIL1C')
GROUP BY tile
