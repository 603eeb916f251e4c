-- Each year's medal table, counting a squad's medal once.
WITH awards AS (
    SELECT DISTINCT year, event, country, noc, medal
    FROM prior_fact
    JOIN prior_dim_date USING (dim_date_key)
    JOIN prior_dim_event USING (dim_event_key)
    JOIN prior_dim_country USING (dim_country_key)
    WHERE medal IN ('Gold', 'Silver', 'Bronze')
        AND COLUMNS('^(year|event|country|noc)$') IS NOT NULL
),
counted AS (
    SELECT year, noc, count(*) FILTER (medal = 'Gold') AS gold,
        count(*) FILTER (medal = 'Silver') AS silver, count(*) FILTER (medal = 'Bronze') AS bronze,
        count(*) AS total
    FROM awards GROUP BY ALL
)
SELECT *, (
    SELECT 1 + count(*) FROM counted ahead
    WHERE ahead.year = c.year
        AND [ahead.gold, ahead.silver, ahead.bronze] > [c.gold, c.silver, c.bronze]
)::INTEGER AS place
FROM counted c
