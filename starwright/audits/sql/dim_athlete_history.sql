-- The versions of each athlete and the date ids between which each held.
WITH daily AS (
    SELECT * FROM source_data
    WHERE id IS NOT NULL AND date_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, date_id
        ORDER BY load_no DESC NULLS LAST, name DESC NULLS LAST, sex DESC NULLS LAST,
            age DESC NULLS LAST, height DESC NULLS LAST, weight DESC NULLS LAST)
),
versions AS (
    SELECT * FROM daily
    WINDOW dates AS (PARTITION BY id ORDER BY date_id)
    QUALIFY row_number() OVER dates = 1
        OR name IS DISTINCT FROM lag(name) OVER dates
        OR sex IS DISTINCT FROM lag(sex) OVER dates
        OR age IS DISTINCT FROM lag(age) OVER dates
        OR height IS DISTINCT FROM lag(height) OVER dates
        OR weight IS DISTINCT FROM lag(weight) OVER dates
)
SELECT id, (row_number() OVER dates)::INTEGER AS version_no, name, sex, age, height, weight,
    date_id AS valid_from, lead(date_id) OVER dates AS valid_to
FROM versions
WINDOW dates AS (PARTITION BY id ORDER BY date_id)
