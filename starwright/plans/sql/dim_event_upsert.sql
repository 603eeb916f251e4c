-- The standing event dimension after a type 1 upsert of the whole source.
WITH silver AS (
    SELECT *, team AS country, weight / nullif((height / 100) * (height / 100), 0) AS bmi
    FROM source_data
),
event_members AS (
    SELECT * FROM silver
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, sport DESC NULLS LAST)
)
SELECT s.dim_event_key, m.event, m.sport
FROM prior_dim_event s JOIN event_members m ON s.event IS NOT DISTINCT FROM m.event
UNION ALL
SELECT s.*
FROM prior_dim_event s ANTI JOIN event_members m ON s.event IS NOT DISTINCT FROM m.event
UNION ALL
SELECT (SELECT coalesce(max(dim_event_key), 0) FROM prior_dim_event)
        + row_number() OVER (ORDER BY m.event NULLS FIRST),
    m.event, m.sport
FROM event_members m ANTI JOIN prior_dim_event s ON s.event IS NOT DISTINCT FROM m.event
