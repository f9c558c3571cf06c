WITH versions AS (
    SELECT id, $tile AS tile, $acquired AS acquired, $baseline AS baseline
    FROM dataset_location
    WHERE tile IS NOT NULL AND acquired IS NOT NULL AND baseline IS NOT NULL
), compared AS (
    SELECT *, first_value(id) OVER newest AS newest_id,
           first_value(baseline) OVER newest AS newest_baseline
    FROM versions WINDOW newest AS (PARTITION BY tile, acquired ORDER BY baseline DESC, id)
)
SELECT job.id AS job_id, tile, acquired, baseline, newest_id, newest_baseline,
       EXISTS (
           FROM process_executions other
           WHERE other.processor_id = job.processor_id AND other.src_product_id = newest_id
       ) AS already_taken
FROM process_executions job JOIN compared ON compared.id = src_product_id
WHERE status = 'finished' AND baseline < newest_baseline
