SELECT date_trunc('hour', ts) AS window_start, step, outcome,
       count(*) AS line_count, sum(seconds) AS total_seconds
FROM $step_lines WHERE ts IS NOT NULL GROUP BY ALL
