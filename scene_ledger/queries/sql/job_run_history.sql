WITH lines AS (
    SELECT job_id, ts, message, min(id) AS id,
           CASE WHEN starts_with(message, 'Retrying job.') THEN 'retry'
                WHEN starts_with(message, 'Update started from ') THEN 'update'
                ELSE 'process' END AS kind
    FROM job_log WHERE ts IS NOT NULL GROUP BY job_id, ts, message
), marked AS (
    SELECT *, kind <> 'process' OR row_number() OVER (PARTITION BY job_id ORDER BY ts, id) = 1
               AS opens,
           regexp_extract(message, '^Final status set to (FINISHED|FAILED|SKIPPED)\z', 1) AS ending
    FROM lines
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY ts, id) AS run_no
    FROM marked
)
SELECT job_id, run_no, first(kind ORDER BY ts, id) AS opened_by,
       min(ts) AS started, max(ts) AS ended, count(*) AS line_count,
       lower(last(ending ORDER BY ts, id) FILTER (ending <> '')) AS outcome
FROM numbered GROUP BY job_id, run_no
