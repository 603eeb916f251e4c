-- The running standings after each date of a year.
WITH medals AS (
    SELECT DISTINCT year, date_id, event, country, noc, medal
    FROM prior_fact
    JOIN prior_dim_date USING (dim_date_key)
    JOIN prior_dim_event USING (dim_event_key)
    JOIN prior_dim_country USING (dim_country_key)
    WHERE medal IN ('Gold', 'Silver', 'Bronze')
        AND COLUMNS('^(year|date_id|event|country|noc)$') IS NOT NULL
),
awards AS (
    SELECT year, noc, min(date_id) AS won_on FROM medals GROUP BY year, event, country, noc, medal
),
dates AS (SELECT DISTINCT year, won_on AS date_id FROM awards)
SELECT year, date_id, noc, count(*) FILTER (won_on = date_id) AS medals_today,
    count(*) AS medals_so_far,
    (rank() OVER (PARTITION BY year, date_id ORDER BY count(*) DESC))::INTEGER AS place
FROM dates JOIN awards USING (year)
WHERE won_on <= date_id
GROUP BY year, date_id, noc
