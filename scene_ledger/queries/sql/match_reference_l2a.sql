WITH outputs AS (
    SELECT id AS job_id, string_split(string_split(dst_path, '/')[-1], '_') AS fields
    FROM process_executions WHERE dst_path <> ''
), matched AS (
    SELECT job_id, fields[3] AS time_text, fields[6] AS tile_text, min(uri_body) AS reference_uri
    FROM outputs
    LEFT JOIN dataset_location
        ON fields[3] = nullif(regexp_extract(uri_body, '(?s).*MSIL2A_([0-9]{8}T[0-9]{6})', 1), '')
        AND fields[6] = 'T' || $tile
    GROUP BY ALL
)
SELECT * EXCLUDE (folder),
       folder || '/' || replace(string_split(folder, '/')[-1], '.SAFE', '') || '-ql.jpg'
           AS quicklook_path
FROM (
    SELECT *, 's3:' || replace(string_split(reference_uri, '.COG')[1], '-cog-01', '') AS folder
    FROM matched
)
