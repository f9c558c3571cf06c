SELECT log_id, job_id, dc, wc, sc, cc, $acquired AS acquired, $tile AS tile
FROM $cover_lines
WHERE contains(message, 'Skip') AND coalesce(dc, wc, sc, cc) IS NOT NULL
