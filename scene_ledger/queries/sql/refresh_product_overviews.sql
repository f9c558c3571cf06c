WITH placed AS (
    SELECT datasets.dataset_type_ref AS product_id, region_code, center_time
    FROM datasets JOIN dataset_spatial USING (id)
), entries AS (
    SELECT product_id, 'region' AS cache_name, region_code AS entry_key, center_time FROM placed
    UNION ALL
    SELECT product_id, 'time_overview', strftime(center_time, '%Y-%m'), center_time FROM placed
), counted AS (
    SELECT product_id, cache_name, entry_key, count(*) AS found,
           min(center_time) AS time_earliest, max(center_time) AS time_latest
    FROM entries WHERE entry_key IS NOT NULL GROUP BY product_id, cache_name, entry_key
), listed AS (
    SELECT DISTINCT id AS product_id, entry.cache_name, entry.entry_key, true AS was_listed
    FROM (SELECT id, unnest(cache_rows) AS entry FROM dataset_type)
    WHERE entry.cache_name IN ('region', 'time_overview') AND entry.entry_key IS NOT NULL
)
SELECT product_id, cache_name, entry_key, coalesce(found, 0) AS dataset_count,
       time_earliest, time_latest, was_listed IS NOT NULL AS listed
FROM counted FULL JOIN listed USING (product_id, cache_name, entry_key)
