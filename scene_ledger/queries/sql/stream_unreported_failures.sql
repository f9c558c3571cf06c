SELECT id AS log_id, line.job_id,
       regexp_extract(line.message, '^Step ''(.+?)'' failed after ', 1) AS step,
       line.ts AS failed_at, min(seq) AS report_seq, min(seq) IS NULL AS unreported
FROM job_log line
LEFT JOIN job_reports report ON report.job_id = line.job_id AND status = 'failed'
    AND report.ts BETWEEN line.ts AND line.ts + INTERVAL 60 SECOND
WHERE line.ts IS NOT NULL AND step <> ''
GROUP BY ALL
