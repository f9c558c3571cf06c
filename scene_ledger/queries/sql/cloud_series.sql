FROM (
    SELECT log_id, unnest(['dc', 'wc', 'sc', 'cc']) AS statistic, $tile AS tile,
           $acquired AS acquired, unnest([dc, wc, sc, cc]) AS cover_percent
    FROM $cover_lines WHERE contains(message, 'Skip')
)
WHERE cover_percent IS NOT NULL AND tile IN ('33VVH', '33VVJ', '33VWH', '33VWJ')
