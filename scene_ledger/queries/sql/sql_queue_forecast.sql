SELECT tile, min(queue_position) AS first_position, max(queue_position) AS last_position,
       arg_min(id, queue_position) AS next_id, arg_max(id, queue_position) AS last_id,
       168 * max(queue_position) / (
           SELECT nullif(count(*), 0) FROM process_executions
           WHERE start_time >= '2024-12-25' AND start_time < '2025-01-01'
       ) AS hours_to_clear
FROM $unprocessed_scenes GROUP BY tile
