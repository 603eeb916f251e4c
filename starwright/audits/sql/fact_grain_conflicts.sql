-- The entries with several rows, with their first medal and the one that a merge keeps.
SELECT id, date_id, event, team AS country, count(*) AS row_count,
    count(DISTINCT [medal]) AS medal_variants,
    first(medal ORDER BY load_no, medal NULLS FIRST) AS first_medal,
    last(medal ORDER BY load_no, medal NULLS FIRST) AS kept_medal
FROM source_data
GROUP BY ALL
HAVING count(*) > 1
