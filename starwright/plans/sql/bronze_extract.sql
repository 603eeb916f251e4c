-- The source rows above the stored mark, with that mark and the next.
WITH mark AS (
    SELECT max(last_load) AS last_load FROM watermark_table WHERE source_name = 'source_data'
)
SELECT source_data.*, last_load AS lower_mark, (SELECT max(date_id) FROM source_data) AS new_mark
FROM source_data, mark
WHERE date_id IS NOT NULL AND (last_load IS NULL OR date_id > last_load)
