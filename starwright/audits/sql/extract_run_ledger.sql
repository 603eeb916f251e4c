-- Per load, the marks of an extraction after it and what becomes of its rows.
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
SELECT load_no, lower_mark, upper_mark,
    count(*) AS rows_arrived,
    count(*) FILTER (is_extracted) AS rows_extracted,
    count(*) FILTER (date_id <= lower_mark) AS rows_late,
    count(*) FILTER (date_id IS NULL) AS rows_unmarked
FROM arrivals
GROUP BY ALL
