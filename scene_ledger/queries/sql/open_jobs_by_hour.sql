WITH spans AS (
    SELECT processor_id, start_time,
           if(status = 'running', TIMESTAMP '2025-01-01', updated_at) AS end_time
    FROM process_executions
), instants AS (
    SELECT processor_id,
           unnest(range(TIMESTAMP '2024-10-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR)) AS instant
    FROM (SELECT DISTINCT processor_id FROM spans)
    UNION
    SELECT processor_id, start_time
    FROM spans WHERE start_time >= '2024-10-01' AND start_time < '2025-01-01'
), loads AS (
    SELECT instants.processor_id, instant, count(start_time) AS open_jobs
    FROM instants
    LEFT JOIN spans ON spans.processor_id = instants.processor_id
        AND start_time <= instant AND instant < end_time
    GROUP BY ALL
)
SELECT processor_id, date_trunc('hour', instant) AS hour_start,
       arg_min(open_jobs, instant) AS open_at_start, max(open_jobs) AS peak_open
FROM loads GROUP BY ALL
