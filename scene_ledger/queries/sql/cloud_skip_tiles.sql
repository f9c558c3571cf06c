SELECT $tile AS tile, count(*) AS line_count, count(DISTINCT src_product_id) AS scene_count
FROM $cover_lines
WHERE contains(message, 'Skip') AND coalesce(dc, wc, sc, cc) IS NOT NULL AND tile IS NOT NULL
GROUP BY ALL
