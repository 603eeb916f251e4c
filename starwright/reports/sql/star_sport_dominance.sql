-- Per sport, the leading nation and the concentration of its awards.
WITH awards AS (
    SELECT DISTINCT sport, year, event, country, noc, medal
    FROM prior_fact
    JOIN prior_dim_date USING (dim_date_key)
    JOIN prior_dim_event USING (dim_event_key)
    JOIN prior_dim_country USING (dim_country_key)
    WHERE medal IN ('Gold', 'Silver', 'Bronze')
        AND COLUMNS('^(sport|year|event|country|noc)$') IS NOT NULL
),
shares AS (
    SELECT sport, noc, count(*) AS won, count(*) / sum(count(*)) OVER (PARTITION BY sport) AS share
    FROM awards GROUP BY sport, noc
)
SELECT sport, sum(won)::BIGINT AS awards, count(*) AS nations,
    first(noc ORDER BY won DESC, noc) AS top_noc, max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY sport
