WITH scenes AS (
    SELECT src_product_id AS id, $tile AS tile, $acquired AS acquired, arg_max(cc, log_id) AS cover
    FROM $cover_lines WHERE cc IS NOT NULL GROUP BY ALL
)
SELECT tile, date_trunc('month', acquired)::DATE AS acquired_month, count(*) AS scene_count,
       avg(cover) AS mean_cc, min(cover) AS min_cc, count(*) FILTER (cover <= 20) AS clear_count,
       first(id ORDER BY cover, id) AS clearest_id
FROM scenes WHERE tile IS NOT NULL AND acquired IS NOT NULL
GROUP BY ALL
