-- The standing athlete dimension after a type 1 upsert of the whole source.
WITH silver AS (
    SELECT *, team AS country, weight / nullif((height / 100) * (height / 100), 0) AS bmi
    FROM source_data
),
athlete_members AS (
    SELECT * FROM silver
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, name DESC NULLS LAST,
            sex DESC NULLS LAST, age DESC NULLS LAST, height DESC NULLS LAST,
            weight DESC NULLS LAST)
)
SELECT s.dim_athlete_key, m.id, m.name, m.sex, m.age, m.height, m.weight, m.bmi
FROM prior_dim_athlete s JOIN athlete_members m ON s.id IS NOT DISTINCT FROM m.id
UNION ALL
SELECT s.*
FROM prior_dim_athlete s ANTI JOIN athlete_members m ON s.id IS NOT DISTINCT FROM m.id
UNION ALL
SELECT (SELECT coalesce(max(dim_athlete_key), 0) FROM prior_dim_athlete)
        + row_number() OVER (ORDER BY m.id NULLS FIRST),
    m.id, m.name, m.sex, m.age, m.height, m.weight, m.bmi
FROM athlete_members m ANTI JOIN prior_dim_athlete s ON s.id IS NOT DISTINCT FROM m.id
