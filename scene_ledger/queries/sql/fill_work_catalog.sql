SELECT *, false AS inserted FROM work_location
UNION ALL
SELECT *, true
FROM dataset_location
WHERE regexp_matches(uri_body, '(?i)T33VVH|T33VVJ|T33VWH|T33VWJ')
  AND try_strptime(regexp_extract(uri_body, '(?s).*MSIL1C_([0-9]{8})T', 1), '%Y%m%d') > '2024-05-01'
  AND id NOT IN (SELECT id FROM work_location)
