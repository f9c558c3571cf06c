WITH failures AS (
    SELECT job_id, ts, unnest(regexp_extract(
               message,
               '^Step ''(.+?)'' failed after [0-9]+\.[0-9]+ seconds\. Reason: ([^,]*)',
               ['step', 'error_type']))
    FROM job_log
), errors AS (
    SELECT step, error_type,
           count(*) AS line_count, count(DISTINCT job_id) AS job_count, max(ts) AS last_ts
    FROM failures WHERE step <> ''
    GROUP BY ALL
)
SELECT step,
       row_number() OVER (PARTITION BY step ORDER BY line_count DESC, error_type)::INTEGER
           AS error_rank,
       error_type, line_count, job_count, last_ts
FROM errors QUALIFY error_rank <= 3
