-- The moves of athletes from one nation code to another between their years.
WITH coded AS (
    SELECT *, translate(noc, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM source_data WHERE COLUMNS('^(id|year|noc)$') IS NOT NULL
),
yearly AS (
    SELECT id, year, last(code ORDER BY date_id NULLS FIRST, load_no, code) AS to_noc
    FROM coded GROUP BY ALL
),
moves AS (SELECT *, lag(to_noc) OVER (PARTITION BY id ORDER BY year) AS from_noc FROM yearly)
SELECT from_noc, to_noc, count(*) AS switches, count(DISTINCT id) AS athletes
FROM moves WHERE from_noc <> to_noc
GROUP BY ALL
