SELECT id,
       row_number() OVER (ORDER BY $tile NULLS LAST, $acquired DESC NULLS LAST, id)
           AS queue_position,
       $tile AS tile, $acquired AS acquired, $src_uri AS src_uri
FROM $free_scenes WHERE contains(uri_body, 'MSIL1C')
