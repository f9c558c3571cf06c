WITH jobs AS (
    SELECT unnest(if(status = 'failed', ['all', 'failed'], ['all'])) AS scope, span.seconds AS s
    FROM process_executions job LEFT JOIN $spans span ON span.job_id = job.id
    WHERE src_product_id IN (SELECT id FROM dataset_location)
), ranges AS (
    SELECT scope,
           min(s) - if(min(s) = max(s), 0.5, 0)::DOUBLE AS lo,
           max(s) + if(min(s) = max(s), 0.5, 0)::DOUBLE AS hi,
           count(*) - count(s) AS missing_jobs
    FROM jobs GROUP BY scope HAVING count(s) > 0
), counts AS (
    SELECT scope, least(floor(50 * (s - lo) / (hi - lo)), 49)::INTEGER AS bin, count(*) AS n
    FROM jobs JOIN ranges USING (scope) WHERE s IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT *, lo + bin * (hi - lo) / 50 AS lower_edge,
           greatest(floor(lower_edge), 0)::BIGINT AS whole
    FROM (SELECT *, unnest(range(50))::INTEGER AS bin FROM ranges)
)
SELECT scope, bin, lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
       printf('%d:%02d', whole // 60, whole % 60) AS label,
       coalesce(n, 0) AS job_count, missing_jobs
FROM bins LEFT JOIN counts USING (scope, bin)
