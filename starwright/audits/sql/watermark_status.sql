-- The stored and the current mark, and the rows pending, behind and unmarked.
WITH mark AS (
    SELECT max(last_load) AS last_load FROM watermark_table WHERE source_name = 'source_data'
),
judged AS (
    SELECT date_id, date_id IS NOT NULL AND coalesce(date_id > last_load, true) AS is_pending
    FROM source_data, mark
)
SELECT (SELECT last_load FROM mark) AS last_load,
    max(date_id) AS max_date,
    count(*) FILTER (is_pending) AS rows_pending,
    count(DISTINCT date_id) FILTER (is_pending) AS dates_pending,
    count(date_id) FILTER (NOT is_pending) AS rows_behind,
    count(*) - count(date_id) AS rows_unmarked
FROM judged
