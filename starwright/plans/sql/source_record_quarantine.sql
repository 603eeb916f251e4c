-- The CSV records that cannot be loaded, each with its first fault.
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
)
SELECT * FROM records WHERE reason IS NOT NULL
