-- Each athlete as new, absent, changed or unchanged against the standing dimension.
WITH athlete_members AS (
    SELECT * FROM source_data
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, name DESC NULLS LAST,
            sex DESC NULLS LAST, age DESC NULLS LAST, height DESC NULLS LAST,
            weight DESC NULLS LAST)
),
stored AS (
    SELECT * FROM prior_dim_athlete
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY dim_athlete_key)
),
compared AS (
    SELECT coalesce(m.id, s.id) AS id, dim_athlete_key,
        concat_ws(',',
            CASE WHEN m.name IS DISTINCT FROM s.name THEN 'name' END,
            CASE WHEN m.sex IS DISTINCT FROM s.sex THEN 'sex' END,
            CASE WHEN m.age IS DISTINCT FROM s.age THEN 'age' END,
            CASE WHEN m.height IS DISTINCT FROM s.height THEN 'height' END,
            CASE WHEN m.weight IS DISTINCT FROM s.weight THEN 'weight' END) AS differences,
        CASE WHEN dim_athlete_key IS NULL THEN 'new'
            WHEN m.load_no IS NULL THEN 'absent'
            WHEN differences = '' THEN 'unchanged'
            ELSE 'changed'
        END AS status
    FROM athlete_members m FULL JOIN stored s ON m.id IS NOT DISTINCT FROM s.id
)
SELECT id, dim_athlete_key, status,
    CASE WHEN status = 'changed' THEN differences END AS changed_columns
FROM compared
