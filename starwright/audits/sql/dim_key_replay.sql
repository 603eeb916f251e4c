-- The surrogate keys that one run per load gives in all four dimensions.
WITH loads AS (SELECT load_no, max(date_id) AS greatest_date FROM source_data GROUP BY load_no),
marks AS (
    SELECT load_no,
        (SELECT max(greatest_date) FROM loads e WHERE e.load_no < l.load_no) AS lower_mark,
        (SELECT max(greatest_date) FROM loads e WHERE e.load_no <= l.load_no) AS upper_mark
    FROM loads l
),
arrivals AS (
    SELECT *, date_id IS NOT NULL AND coalesce(date_id > lower_mark, true) AS is_extracted
    FROM source_data JOIN marks USING (load_no)
)
SELECT 'athlete' AS dimension,
    row_number() OVER (ORDER BY min(load_no), id NULLS FIRST) AS surrogate_key,
    id::VARCHAR AS business_key, min(load_no) AS first_load_no
FROM arrivals WHERE is_extracted GROUP BY id
UNION ALL
SELECT 'date' AS dimension,
    row_number() OVER (ORDER BY min(load_no), date_id NULLS FIRST) AS surrogate_key,
    date_id::VARCHAR AS business_key, min(load_no) AS first_load_no
FROM arrivals WHERE is_extracted GROUP BY date_id
UNION ALL
SELECT 'event' AS dimension,
    row_number() OVER (ORDER BY min(load_no), event NULLS FIRST) AS surrogate_key,
    event::VARCHAR AS business_key, min(load_no) AS first_load_no
FROM arrivals WHERE is_extracted GROUP BY event
UNION ALL
SELECT 'country' AS dimension,
    row_number() OVER (ORDER BY min(load_no), team NULLS FIRST) AS surrogate_key,
    team::VARCHAR AS business_key, min(load_no) AS first_load_no
FROM arrivals WHERE is_extracted GROUP BY team
