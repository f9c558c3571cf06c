SELECT job_id, count(*) AS line_count, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS execution_seconds,
       last(message ORDER BY ts, id) FILTER (ts IS NOT NULL) AS last_message
FROM job_log GROUP BY job_id
