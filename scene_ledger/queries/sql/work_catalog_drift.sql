SELECT id,
       CASE WHEN scene.id IS NULL THEN 'gone'
            WHEN held.id IS NULL THEN if(contains(scene.uri_body, 'MSIL1C'), 'missing', NULL)
            WHEN held IS DISTINCT FROM scene THEN 'changed' END AS drift,
       held.uri_body AS work_uri, scene.uri_body AS catalog_uri,
       (SELECT count(*) FROM process_executions WHERE src_product_id = coalesce(held.id, scene.id))
           AS job_count
FROM work_location held FULL JOIN dataset_location scene USING (id)
WHERE drift IS NOT NULL
