-- The rows that no extraction takes and whose content no extracted row repeats.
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
),
contents AS (
    SELECT *, (id, date_id, event, team) AS entry,
        (day, month, year, name, sex, age, height, weight, noc, games, season, city, sport, medal)
            AS details
    FROM arrivals
),
extracted AS (SELECT entry, details FROM contents WHERE is_extracted)
SELECT load_no, date_id, id, event, team, medal, lower_mark AS mark_at_arrival,
    CASE WHEN date_id IS NULL THEN 'unmarked'
        WHEN EXISTS (SELECT 1 FROM extracted x WHERE x.entry IS NOT DISTINCT FROM m.entry)
            THEN 'correction'
        ELSE 'new_entry'
    END AS kind
FROM contents m ANTI JOIN extracted x
    ON x.entry IS NOT DISTINCT FROM m.entry AND x.details IS NOT DISTINCT FROM m.details
WHERE NOT is_extracted
