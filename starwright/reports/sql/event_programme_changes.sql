-- The events added, dropped or brought back at each edition.
WITH held AS (
    SELECT DISTINCT season, year, event FROM source_data
    WHERE COLUMNS('^(season|year|event)$') IS NOT NULL
),
editions AS (
    SELECT season, year, lag(year) OVER (PARTITION BY season ORDER BY year) AS previous_year
    FROM held GROUP BY season, year
),
programme AS (SELECT season, event, list(year) AS years FROM held GROUP BY ALL)
SELECT season, year, event,
    CASE WHEN NOT list_contains(years, year) THEN 'dropped'
        WHEN list_min(years) < year THEN 'returned'
        ELSE 'added'
    END AS status
FROM editions JOIN programme USING (season)
WHERE list_contains(years, year) <> list_contains(years, previous_year)
