-- The latest attributes of every athlete, with keys from 1 in id order.
WITH athlete_members AS (
    SELECT * FROM source_data
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, name DESC NULLS LAST,
            sex DESC NULLS LAST, age DESC NULLS LAST, height DESC NULLS LAST,
            weight DESC NULLS LAST)
)
SELECT row_number() OVER (ORDER BY id NULLS FIRST) AS dim_athlete_key,
    id, name, sex, age, height, weight, weight / nullif((height / 100) * (height / 100), 0) AS bmi
FROM athlete_members
