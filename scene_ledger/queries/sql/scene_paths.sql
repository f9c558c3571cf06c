SELECT id, uri_scheme || ':' || uri_body AS location_uri, source_path, $src_uri AS src_uri,
       $product_name AS product_name, $label AS label
FROM (SELECT *, $source_path AS source_path FROM dataset_location)
