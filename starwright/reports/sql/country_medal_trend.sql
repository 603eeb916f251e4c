-- Each nation's awards against those at the previous edition of the season.
WITH results AS (
    SELECT season, year, noc, count(DISTINCT [event, team, medal]) FILTER (
        event IS NOT NULL AND team IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')
    ) AS awards
    FROM source_data WHERE COLUMNS('^(season|year|noc)$') IS NOT NULL
    GROUP BY ALL
),
dated AS (
    SELECT *, (
        SELECT max(e.year) FROM results e WHERE e.season = r.season AND e.year < r.year
    ) AS previous_year
    FROM results r
)
SELECT d.*,
    CASE WHEN d.previous_year IS NOT NULL THEN coalesce(p.awards, 0) END AS previous_awards,
    d.awards - previous_awards AS gain
FROM dated d
LEFT JOIN results p ON p.season = d.season AND p.noc = d.noc AND p.year = d.previous_year
