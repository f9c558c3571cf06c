SELECT id AS job_id, dst_path, count(*) OVER same_path AS sharing_jobs,
       count(DISTINCT src_product_id) OVER same_path AS sharing_scenes,
       first_value(id) OVER (same_path ORDER BY finished_time DESC NULLS LAST, id DESC)
           AS last_writer_id,
       id <> last_writer_id AS overwritten
FROM process_executions WHERE status = 'finished' AND dst_path <> ''
WINDOW same_path AS (PARTITION BY dst_path)
QUALIFY sharing_jobs > 1
