-- The standing star, flattened, after appending the delivered files to the source and running
-- once.
WITH lines AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY file_name, delivery_no) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        END AS fields
    FROM csv_lines
),
fields AS (
    SELECT *,
        CASE WHEN raw IN ('', 'NA', '"NA"') THEN NULL
            WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"')
            ELSE raw
        END AS content
    FROM (
        SELECT file_name, delivery_no, line_no, is_header,
            unnest(fields) AS raw, generate_subscripts(fields, 1) AS place
        FROM lines
    )
),
result_columns AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (SELECT ['date_id', 'day', 'month', 'year', 'id', 'name', 'sex', 'age', 'height', 'weight',
        'team', 'noc', 'games', 'season', 'city', 'sport', 'event', 'medal'] AS names)
),
header_columns AS (
    SELECT file_name, delivery_no, place, column_name, column_no
    FROM fields JOIN result_columns ON is_header AND lower(content) = column_name
),
headers AS (
    SELECT file_name, delivery_no, any_value(len(fields)) AS width,
        count(column_name) = 18 AND count(DISTINCT column_name) = 18 AS is_sound
    FROM lines LEFT JOIN header_columns USING (file_name, delivery_no)
    WHERE is_header
    GROUP BY file_name, delivery_no
),
cells AS (
    SELECT file_name, delivery_no, line_no, column_name, column_no, content,
        CASE WHEN regexp_full_match(content, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(split_part(trim(content), '.', 1) AS BIGINT)
        END AS number,
        content IS NOT NULL AND CASE
            WHEN column_name = 'id' THEN number IS NULL
            WHEN column_name IN ('day', 'month', 'year', 'age', 'height', 'weight')
                THEN try_cast(number AS INTEGER) IS NULL
            ELSE false
        END AS is_bad
    FROM fields JOIN header_columns USING (file_name, delivery_no, place)
    WHERE NOT is_header
),
bad_numbers AS (
    SELECT file_name, delivery_no, line_no, arg_min(column_name, column_no) AS first_bad
    FROM cells WHERE is_bad GROUP BY ALL
),
records AS (
    SELECT file_name, delivery_no, line_no, line_text,
        CASE WHEN NOT is_sound THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) <> width THEN 'malformed'
            WHEN first_bad IS NOT NULL THEN 'bad_number'
        END AS reason,
        CASE WHEN reason = 'bad_number' THEN first_bad END AS bad_column
    FROM lines
    JOIN headers USING (file_name, delivery_no)
    LEFT JOIN bad_numbers USING (file_name, delivery_no, line_no)
    WHERE NOT is_header AND line_text <> ''
),
counted AS (
    SELECT file_name, delivery_no, count(line_no) AS record_count,
        CASE WHEN is_sound THEN count(reason) END AS bad_records
    FROM headers LEFT JOIN records USING (file_name, delivery_no)
    GROUP BY file_name, delivery_no, is_sound
),
deliveries AS (
    SELECT *,
        CASE WHEN bad_records IS NULL THEN 'bad_header'
            WHEN bad_records > 0 THEN 'bad_records'
            WHEN EXISTS (
                SELECT 1 FROM counted later
                WHERE later.file_name = d.file_name AND later.delivery_no > d.delivery_no
                    AND later.bad_records = 0
            ) THEN 'replaced'
            ELSE 'loaded'
        END AS status
    FROM counted d
),
loaded AS (
    SELECT file_name, delivery_no,
        max(content) FILTER (column_name = 'date_id') AS date_id,
        max(try_cast(number AS INTEGER)) FILTER (column_name = 'day') AS day,
        max(try_cast(number AS INTEGER)) FILTER (column_name = 'month') AS month,
        max(try_cast(number AS INTEGER)) FILTER (column_name = 'year') AS year,
        max(number) FILTER (column_name = 'id') AS id,
        max(content) FILTER (column_name = 'name') AS name,
        max(content) FILTER (column_name = 'sex') AS sex,
        max(try_cast(number AS INTEGER)) FILTER (column_name = 'age') AS age,
        max(try_cast(number AS INTEGER)) FILTER (column_name = 'height') AS height,
        max(try_cast(number AS INTEGER)) FILTER (column_name = 'weight') AS weight,
        max(content) FILTER (column_name = 'team') AS team,
        max(content) FILTER (column_name = 'noc') AS noc,
        max(content) FILTER (column_name = 'games') AS games,
        max(content) FILTER (column_name = 'season') AS season,
        max(content) FILTER (column_name = 'city') AS city,
        max(content) FILTER (column_name = 'sport') AS sport,
        max(content) FILTER (column_name = 'event') AS event,
        max(content) FILTER (column_name = 'medal') AS medal
    FROM deliveries
    JOIN records USING (file_name, delivery_no)
    JOIN cells USING (file_name, delivery_no, line_no)
    WHERE status = 'loaded'
    GROUP BY file_name, delivery_no, line_no
),
grown_source AS (
    SELECT * FROM source_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, delivery_no),
        (SELECT greatest(max(load_no), 0) + 1 FROM source_data) AS load_no
    FROM loaded
),
mark AS (
    SELECT max(last_load) AS last_load FROM watermark_table WHERE source_name = 'source_data'
),
taken AS (
    SELECT *, team AS country, weight / nullif((height / 100) * (height / 100), 0) AS bmi
    FROM grown_source, mark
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
dim_athlete AS (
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
),
athlete_keys AS (
    SELECT id, min(dim_athlete_key) AS dim_athlete_key FROM dim_athlete GROUP BY id
),
date_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date_id
        ORDER BY load_no DESC NULLS LAST, day DESC NULLS LAST, month DESC NULLS LAST,
            year DESC NULLS LAST)
),
dim_date AS (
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
),
date_keys AS (
    SELECT date_id, min(dim_date_key) AS dim_date_key FROM dim_date GROUP BY date_id
),
event_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, sport DESC NULLS LAST)
),
dim_event AS (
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
),
event_keys AS (
    SELECT event, min(dim_event_key) AS dim_event_key FROM dim_event GROUP BY event
),
country_members AS (
    SELECT * FROM taken
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, noc DESC NULLS LAST)
),
dim_country AS (
    SELECT s.dim_country_key, m.country, m.noc
    FROM prior_dim_country s JOIN country_members m ON s.country IS NOT DISTINCT FROM m.country
    UNION ALL
    SELECT s.*
    FROM prior_dim_country s ANTI JOIN country_members m ON s.country IS NOT DISTINCT FROM m.country
    UNION ALL
    SELECT (SELECT coalesce(max(dim_country_key), 0) FROM prior_dim_country)
            + row_number() OVER (ORDER BY m.country NULLS FIRST),
        m.country, m.noc
    FROM country_members m ANTI JOIN prior_dim_country s ON s.country IS NOT DISTINCT FROM m.country
),
country_keys AS (
    SELECT country, min(dim_country_key) AS dim_country_key FROM dim_country GROUP BY country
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
merged AS (
    SELECT CASE WHEN i.load_no IS NULL THEN s.medal ELSE i.medal END AS medal,
        coalesce(s.dim_athlete_key, i.dim_athlete_key) AS dim_athlete_key,
        coalesce(s.dim_date_key, i.dim_date_key) AS dim_date_key,
        coalesce(s.dim_event_key, i.dim_event_key) AS dim_event_key,
        coalesce(s.dim_country_key, i.dim_country_key) AS dim_country_key
    FROM prior_fact s FULL JOIN incoming i
        ON s.dim_athlete_key IS NOT DISTINCT FROM i.dim_athlete_key
        AND s.dim_date_key IS NOT DISTINCT FROM i.dim_date_key
        AND s.dim_event_key IS NOT DISTINCT FROM i.dim_event_key
        AND s.dim_country_key IS NOT DISTINCT FROM i.dim_country_key
)
SELECT merged.*, a.id, a.name, a.sex, a.age, a.height, a.weight,
    d.date_id, d.day, d.month, d.year, e.event, e.sport, c.country, c.noc
FROM merged
LEFT JOIN dim_athlete a USING (dim_athlete_key)
LEFT JOIN dim_date d USING (dim_date_key)
LEFT JOIN dim_event e USING (dim_event_key)
LEFT JOIN dim_country c USING (dim_country_key)
