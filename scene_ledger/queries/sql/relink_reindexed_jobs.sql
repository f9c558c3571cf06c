WITH orphans AS (
    SELECT job.id AS job_id, processor_id, src_product_id AS old_src_product_id,
           (SELECT min(id) FROM dataset_location scene
            WHERE scene.uri_scheme = was.uri_scheme AND scene.uri_body = was.uri_body) AS target_id,
           was.uri_scheme || was.uri_body AS address
    FROM process_executions job LEFT JOIN work_location was ON was.id = job.src_product_id
    WHERE src_product_id NOT IN (SELECT id FROM dataset_location)
), judged AS (
    SELECT orphans.* EXCLUDE (address), CASE
        WHEN address IS NULL THEN 'no_address'
        WHEN target_id IS NULL THEN 'not_indexed'
        WHEN held.id IS NOT NULL
          OR job_id > min(job_id) OVER (PARTITION BY orphans.processor_id, target_id)
        THEN 'conflict'
        ELSE 'relinked' END AS verdict
    FROM orphans LEFT JOIN process_executions held
      ON held.processor_id = orphans.processor_id AND held.src_product_id = target_id
)
SELECT *, if(verdict = 'relinked', target_id, old_src_product_id) AS src_product_id FROM judged
