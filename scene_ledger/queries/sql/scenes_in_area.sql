SELECT id, name AS tile, $acquired AS acquired, min_x, min_y, max_x, max_y,
       min_x >= 13 AND max_x <= 16.5 AND min_y >= 59.5 AND max_y <= 62 AS inside
FROM dataset_location JOIN $tile_boxes ON name = $tile
WHERE contains(uri_body, 'MSIL1C')
  AND max_x >= 13 AND min_x <= 16.5 AND max_y >= 59.5 AND min_y <= 62
