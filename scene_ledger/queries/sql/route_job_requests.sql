SELECT request_id, action, deliveries,
       CASE WHEN action IS NULL OR action NOT IN ('process', 'retry', 'update', 'delete')
                THEN 'invalid_action'
            WHEN action IN ('process', 'retry') AND processor_id IS NULL THEN 'missing_processor'
            WHEN action IN ('update', 'delete')
                AND (old_processor_id IS NULL OR new_processor_id IS NULL) THEN 'missing_processor'
            WHEN action = 'process' AND listing <> 'default' THEN 'unknown_listing'
            WHEN action = 'process' AND NOT $power_on THEN 'power_off'
            ELSE 'accepted' END AS verdict
FROM (SELECT *, count(*) AS deliveries FROM job_requests GROUP BY ALL)
