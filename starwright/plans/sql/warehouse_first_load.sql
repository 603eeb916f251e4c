-- The star, flattened, that a first run builds from all dated source rows.
WITH taken AS (
    SELECT *, team AS country, weight / nullif((height / 100) * (height / 100), 0) AS bmi
    FROM source_data WHERE date_id IS NOT NULL
),
athlete_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, name DESC NULLS LAST,
            sex DESC NULLS LAST, age DESC NULLS LAST, height DESC NULLS LAST,
            weight DESC NULLS LAST)
),
dim_athlete AS (
    SELECT *, row_number() OVER (ORDER BY id NULLS FIRST) AS dim_athlete_key
    FROM athlete_members
),
date_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date_id
        ORDER BY load_no DESC NULLS LAST, day DESC NULLS LAST, month DESC NULLS LAST,
            year DESC NULLS LAST)
),
dim_date AS (
    SELECT *, row_number() OVER (ORDER BY date_id NULLS FIRST) AS dim_date_key
    FROM date_members
),
event_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, sport DESC NULLS LAST)
),
dim_event AS (
    SELECT *, row_number() OVER (ORDER BY event NULLS FIRST) AS dim_event_key
    FROM event_members
),
country_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, noc DESC NULLS LAST)
),
dim_country AS (
    SELECT *, row_number() OVER (ORDER BY country NULLS FIRST) AS dim_country_key
    FROM country_members
),
entries AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, date_id, event, country ORDER BY load_no DESC, medal DESC NULLS LAST)
)
SELECT entries.medal, dim_athlete_key, dim_date_key, dim_event_key, dim_country_key,
    a.id, a.name, a.sex, a.age, a.height, a.weight, a.bmi,
    d.date_id, d.day, d.month, d.year, e.event, e.sport, c.country, c.noc
FROM entries
LEFT JOIN dim_athlete a ON a.id = entries.id
LEFT JOIN dim_date d ON d.date_id = entries.date_id
LEFT JOIN dim_event e ON e.event = entries.event
LEFT JOIN dim_country c ON c.country = entries.country
