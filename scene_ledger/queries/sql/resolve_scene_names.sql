WITH wanted AS (
    SELECT DISTINCT regexp_extract(
        uri_body,
        '(?s).*(S2[A-Z]_MSIL1C_\d{8}T\d{6}_N\d{4}_R\d{3}_T[0-9A-Z]{5}_\d{8}T\d{6})', 1) AS name
    FROM work_location
), matched AS (
    SELECT name, count(id) AS match_count, min(id) AS location_id, arg_min(uri_body, id) AS uri_body
    FROM wanted LEFT JOIN dataset_location ON contains(uri_body, name)
    WHERE name <> ''
    GROUP BY name
)
SELECT *, (location_id IN (SELECT id FROM work_location)) IS TRUE AS in_work FROM matched
