SELECT log_id, job_id, ts, step, outcome, seconds, parts[1] AS error_type,
       CASE WHEN len(parts) > 1 THEN array_to_string(parts[2:], ',') END AS error_text
FROM (
    SELECT *, CASE WHEN outcome = 'failed' AND starts_with(rest, ' Reason: ')
                   THEN string_split(substr(rest, 10), ',') END AS parts
    FROM $step_lines
)
