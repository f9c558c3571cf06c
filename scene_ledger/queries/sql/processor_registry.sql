WITH entries AS (
    SELECT try_cast(entry ->> 'id' AS BIGINT) AS processor_id, arg_min(entry, place) AS entry
    FROM $registry WHERE json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT') GROUP BY 1
), jobs AS (
    SELECT processor_id, count(*) AS n FROM process_executions GROUP BY processor_id
)
SELECT processor_id, entry IS NOT NULL AS registered,
       if(json_type(entry, '$.processor_name') = 'VARCHAR', entry ->> 'processor_name', NULL)
           AS processor_name,
       if(json_type(entry, '$.baseline') = 'VARCHAR', entry ->> 'baseline', NULL) AS baseline,
       CASE (entry -> 'enabled')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
           AS enabled,
       try_cast(entry ->> 'retry_limit' AS INTEGER) AS retry_limit,
       try_cast(entry ->> '$.parameters.cloud_threshold' AS DOUBLE) AS cloud_threshold,
       try_cast(entry -> 'required_bands' AS VARCHAR[]) AS required_bands,
       try_cast(entry ->> 'updated_at' AS TIMESTAMP) AS updated_at,
       coalesce(n, 0) AS job_count
FROM entries FULL JOIN jobs USING (processor_id)
