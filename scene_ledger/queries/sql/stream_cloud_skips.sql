SELECT $tile AS tile, count(*) AS line_count, avg(cc) AS mean_cc,
       last(cc ORDER BY ts NULLS FIRST, log_id) AS latest_cc, max(ts) AS latest_ts
FROM $cover_lines
WHERE contains(message, 'Skip') AND cc IS NOT NULL AND tile IS NOT NULL
GROUP BY ALL
