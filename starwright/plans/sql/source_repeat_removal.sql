-- Each distinct record with its number of copies and its first and last load.
SELECT * EXCLUDE (load_no),
    count(*) AS copies, min(load_no) AS first_load_no, max(load_no) AS last_load_no
FROM source_data
GROUP BY ALL
