SELECT step, outcome, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY step) AS outcome_share,
       avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS p50_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds,
       max(seconds) AS max_seconds
FROM $step_lines GROUP BY step, outcome
