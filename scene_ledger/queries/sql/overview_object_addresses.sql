SELECT id AS job_id, dst_path || '/overview.jpg' AS overview_path,
       starts_with(dst_path, 's3://') AS is_s3,
       CASE WHEN is_s3 THEN string_split(overview_path, '/')[3] END AS bucket,
       substr(overview_path, length('s3://' || bucket || '/') + 1) AS object_key,
       if(contains(bucket, 'acct7q'), bucket, 'acct7q:' || bucket) AS qualified_bucket
FROM process_executions WHERE dst_path <> ''
