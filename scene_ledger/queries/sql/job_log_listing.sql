SELECT id AS log_id, job_id, row_number() OVER in_time AS line_no, ts, message,
       epoch_us(ts) - epoch_us(lag(ts) OVER in_time) AS gap_micros
FROM job_log
WINDOW in_time AS (PARTITION BY job_id ORDER BY ts NULLS LAST, id)
