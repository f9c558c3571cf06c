WITH scenes AS (SELECT id, $tile AS tile, $acquired::DATE AS taken_on FROM dataset_location),
covered AS (
    SELECT DISTINCT tile, taken_on AS gap_start
    FROM scenes
    WHERE tile IS NOT NULL AND taken_on IS NOT NULL
      AND id IN (SELECT src_product_id FROM process_executions WHERE status = 'finished')
), gaps AS (
    SELECT *, lead(gap_start) OVER (PARTITION BY tile ORDER BY gap_start) AS gap_end FROM covered
)
SELECT *, (gap_end - gap_start)::INTEGER AS gap_days,
       (SELECT count(*) FROM scenes
        WHERE scenes.tile = gaps.tile AND taken_on > gap_start AND taken_on < gap_end)
           AS scenes_inside
FROM gaps WHERE gap_end - gap_start > 10
