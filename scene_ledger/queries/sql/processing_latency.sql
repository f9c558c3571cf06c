WITH latencies AS (
    SELECT processor_id, date_trunc('week', finished_time)::DATE AS week_start,
           (epoch_us(finished_time) - epoch_us(added)) // 1000000 AS latency
    FROM process_executions JOIN dataset_location scene ON scene.id = src_product_id
    WHERE status = 'finished' AND added <= finished_time
)
SELECT processor_id, week_start, count(*) AS job_count,
       count(*) FILTER (latency <= 86400) AS within_day,
       list(latency ORDER BY latency)[ceil(0.5 * count(*))::BIGINT] AS p50_seconds,
       list(latency ORDER BY latency)[ceil(0.95 * count(*))::BIGINT] AS p95_seconds,
       max(latency) AS max_seconds
FROM latencies GROUP BY processor_id, week_start
