WITH parsed AS (
    SELECT *,
           regexp_extract(message, '^Final status set to (FINISHED|FAILED|SKIPPED)\z', 1) AS ending,
           regexp_extract(message, '^Update started from ([0-9]+) to ([0-9]+)\z', ['a', 'b'])
               AS moved,
           regexp_extract(
               message,
               '^Retrying job\. Old worker ID: (.*?), new worker ID: (.*), attempt: ([0-9]+)\z',
               ['a', 'b', 'n']) AS retried
    FROM job_log
)
SELECT id AS log_id, job_id, ts,
       CASE WHEN ending <> '' THEN 'final' WHEN moved.a <> '' THEN 'update'
            WHEN retried.n <> '' THEN 'retry' END AS kind,
       lower(nullif(ending, '')) AS status,
       try_cast(moved.a AS BIGINT) AS old_processor_id,
       try_cast(moved.b AS BIGINT) AS new_processor_id,
       nullif(retried.a, '') AS old_worker_id, nullif(retried.b, '') AS new_worker_id,
       try_cast(retried.n AS INTEGER) AS attempt
FROM parsed WHERE kind IS NOT NULL
