SELECT id,
       nullif(regexp_extract(uri_body, '(?s).*(S2[A-Z])_MSIL', 1), '') AS mission,
       nullif(regexp_extract(uri_body, '(?s).*MSI(L1C|L2A)_', 1), '') AS scene_level,
       $acquired AS acquired, acquired::DATE AS acquired_date, $baseline AS baseline,
       try_cast(regexp_extract(uri_body, '(?s).*_R([0-9]{3})_', 1) AS INTEGER) AS orbit,
       $tile AS tile, $src_uri AS src_uri
FROM dataset_location
