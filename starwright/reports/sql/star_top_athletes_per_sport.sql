-- The five most decorated athletes of each sport.
WITH wins AS (
    SELECT DISTINCT sport, id, year, event, medal
    FROM prior_fact
    JOIN prior_dim_athlete USING (dim_athlete_key)
    JOIN prior_dim_date USING (dim_date_key)
    JOIN prior_dim_event USING (dim_event_key)
    WHERE medal IN ('Gold', 'Silver', 'Bronze')
        AND COLUMNS('^(sport|id|year|event)$') IS NOT NULL
),
counted AS (
    SELECT sport, id, count(*) AS medals, count(*) FILTER (medal = 'Gold') AS golds
    FROM wins GROUP BY ALL
),
names AS (
    SELECT id, first(name ORDER BY dim_athlete_key) AS name FROM prior_dim_athlete GROUP BY id
)
SELECT sport,
    (row_number() OVER (PARTITION BY sport ORDER BY medals DESC, golds DESC, id))::INTEGER AS place,
    id, name, medals, golds
FROM counted JOIN names USING (id)
QUALIFY place <= 5
