WITH elements AS (
    SELECT unnest(json_extract(value, '$[*]')) AS element
    FROM global_settings WHERE variable_name = 'wanted_scenes'
), wanted AS (
    SELECT DISTINCT element ->> '$' AS name FROM elements WHERE json_type(element) = 'VARCHAR'
), hits AS (
    SELECT name, min(id) AS location_id
    FROM wanted LEFT JOIN dataset_location ON uri_body LIKE '%' || name || '%' ESCAPE '\'
    GROUP BY name
)
SELECT name, location_id, uri_body,
       CASE WHEN location_id IS NULL THEN 'not_found'
            WHEN location_id IN (SELECT id FROM work_location) THEN 'present'
            ELSE 'inserted' END AS outcome
FROM hits LEFT JOIN dataset_location ON id = location_id
