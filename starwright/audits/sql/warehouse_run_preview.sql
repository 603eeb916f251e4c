-- Per gold table, the members or entries that a run would insert and would update.
WITH mark AS (
    SELECT max(last_load) AS last_load FROM watermark_table WHERE source_name = 'source_data'
),
taken AS (
    SELECT *, team AS country
    FROM source_data, mark
    WHERE date_id IS NOT NULL AND (last_load IS NULL OR date_id > last_load)
),
athlete_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, name DESC NULLS LAST,
            sex DESC NULLS LAST, age DESC NULLS LAST, height DESC NULLS LAST,
            weight DESC NULLS LAST)
),
date_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date_id
        ORDER BY load_no DESC NULLS LAST, day DESC NULLS LAST, month DESC NULLS LAST,
            year DESC NULLS LAST)
),
event_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, sport DESC NULLS LAST)
),
country_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, noc DESC NULLS LAST)
),
new_athlete_keys AS (
    SELECT id, (SELECT coalesce(max(dim_athlete_key), 0) FROM prior_dim_athlete)
        + row_number() OVER (ORDER BY id NULLS FIRST)
    FROM (SELECT id FROM taken EXCEPT SELECT id FROM prior_dim_athlete)
),
athlete_keys AS (
    SELECT id, min(dim_athlete_key) AS dim_athlete_key FROM prior_dim_athlete GROUP BY id
    UNION ALL
    FROM new_athlete_keys
),
new_date_keys AS (
    SELECT date_id, (SELECT coalesce(max(dim_date_key), 0) FROM prior_dim_date)
        + row_number() OVER (ORDER BY date_id NULLS FIRST)
    FROM (SELECT date_id FROM taken EXCEPT SELECT date_id FROM prior_dim_date)
),
date_keys AS (
    SELECT date_id, min(dim_date_key) AS dim_date_key FROM prior_dim_date GROUP BY date_id
    UNION ALL
    FROM new_date_keys
),
new_event_keys AS (
    SELECT event, (SELECT coalesce(max(dim_event_key), 0) FROM prior_dim_event)
        + row_number() OVER (ORDER BY event NULLS FIRST)
    FROM (SELECT event FROM taken EXCEPT SELECT event FROM prior_dim_event)
),
event_keys AS (
    SELECT event, min(dim_event_key) AS dim_event_key FROM prior_dim_event GROUP BY event
    UNION ALL
    FROM new_event_keys
),
new_country_keys AS (
    SELECT country, (SELECT coalesce(max(dim_country_key), 0) FROM prior_dim_country)
        + row_number() OVER (ORDER BY country NULLS FIRST)
    FROM (SELECT country FROM taken EXCEPT SELECT country FROM prior_dim_country)
),
country_keys AS (
    SELECT country, min(dim_country_key) AS dim_country_key FROM prior_dim_country GROUP BY country
    UNION ALL
    FROM new_country_keys
),
incoming AS (
    SELECT medal, dim_athlete_key, dim_date_key, dim_event_key, dim_country_key, load_no
    FROM taken
    LEFT JOIN athlete_keys USING (id)
    LEFT JOIN date_keys USING (date_id)
    LEFT JOIN event_keys USING (event)
    LEFT JOIN country_keys USING (country)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dim_athlete_key, dim_date_key, dim_event_key, dim_country_key
        ORDER BY load_no DESC, medal DESC NULLS LAST)
),
compared AS (
    SELECT count(s.held) = 0 AS is_new,
        bool_or(s.held AND s.medal IS DISTINCT FROM i.medal) AS is_changed
    FROM incoming i LEFT JOIN (SELECT *, true AS held FROM prior_fact) s
        ON s.dim_athlete_key IS NOT DISTINCT FROM i.dim_athlete_key
        AND s.dim_date_key IS NOT DISTINCT FROM i.dim_date_key
        AND s.dim_event_key IS NOT DISTINCT FROM i.dim_event_key
        AND s.dim_country_key IS NOT DISTINCT FROM i.dim_country_key
    GROUP BY i.dim_athlete_key, i.dim_date_key, i.dim_event_key, i.dim_country_key
)
SELECT 'fact_results' AS table_name, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (is_changed) AS updated
FROM compared
UNION ALL
SELECT 'dim_athlete', (SELECT count(*) FROM new_athlete_keys), count(*)
FROM athlete_members m SEMI JOIN prior_dim_athlete s
    ON s.id IS NOT DISTINCT FROM m.id
        AND (s.name IS DISTINCT FROM m.name
            OR s.sex IS DISTINCT FROM m.sex
            OR s.age IS DISTINCT FROM m.age
            OR s.height IS DISTINCT FROM m.height
            OR s.weight IS DISTINCT FROM m.weight)
UNION ALL
SELECT 'dim_date', (SELECT count(*) FROM new_date_keys), count(*)
FROM date_members m SEMI JOIN prior_dim_date s
    ON s.date_id IS NOT DISTINCT FROM m.date_id
        AND (s.day IS DISTINCT FROM m.day
            OR s.month IS DISTINCT FROM m.month
            OR s.year IS DISTINCT FROM m.year)
UNION ALL
SELECT 'dim_event', (SELECT count(*) FROM new_event_keys), count(*)
FROM event_members m SEMI JOIN prior_dim_event s
    ON s.event IS NOT DISTINCT FROM m.event
        AND (s.sport IS DISTINCT FROM m.sport)
UNION ALL
SELECT 'dim_country', (SELECT count(*) FROM new_country_keys), count(*)
FROM country_members m SEMI JOIN prior_dim_country s
    ON s.country IS NOT DISTINCT FROM m.country
        AND (s.noc IS DISTINCT FROM m.noc)
