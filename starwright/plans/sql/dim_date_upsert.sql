-- The standing date dimension after a type 1 upsert of the whole source.
WITH silver AS (
    SELECT *, team AS country, weight / nullif((height / 100) * (height / 100), 0) AS bmi
    FROM source_data
),
date_members AS (
    SELECT * FROM silver
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date_id
        ORDER BY load_no DESC NULLS LAST, day DESC NULLS LAST, month DESC NULLS LAST,
            year DESC NULLS LAST)
)
SELECT s.dim_date_key, m.date_id, m.day, m.month, m.year
FROM prior_dim_date s JOIN date_members m ON s.date_id IS NOT DISTINCT FROM m.date_id
UNION ALL
SELECT s.*
FROM prior_dim_date s ANTI JOIN date_members m ON s.date_id IS NOT DISTINCT FROM m.date_id
UNION ALL
SELECT (SELECT coalesce(max(dim_date_key), 0) FROM prior_dim_date)
        + row_number() OVER (ORDER BY m.date_id NULLS FIRST),
    m.date_id, m.day, m.month, m.year
FROM date_members m ANTI JOIN prior_dim_date s ON s.date_id IS NOT DISTINCT FROM m.date_id
