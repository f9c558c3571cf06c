WITH patterns AS (
    SELECT DISTINCT coalesce(src_pattern, 'MSIL1C') AS pattern
    FROM job_requests WHERE action = 'process'
)
SELECT pattern,
       row_number() OVER (
           PARTITION BY pattern ORDER BY $tile NULLS LAST, $acquired DESC NULLS LAST, id
       )::INTEGER AS candidate_rank,
       id, $src_uri AS src_uri, count(*) OVER (PARTITION BY pattern) AS candidate_count
FROM patterns JOIN $free_scenes ON uri_body LIKE '%' || pattern || '%' ESCAPE '\'
QUALIFY candidate_rank <= 5
