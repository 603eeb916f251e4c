-- Entries, medal rows and athletes by year, sport and nation, with subtotals.
SELECT (3 - grouping(year) - grouping(sport) - grouping(noc))::INTEGER AS depth, year, sport, noc,
    count(*) AS entries, count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS medal_rows,
    count(DISTINCT id) AS athletes
FROM prior_fact
LEFT JOIN prior_dim_athlete USING (dim_athlete_key)
LEFT JOIN prior_dim_date USING (dim_date_key)
LEFT JOIN prior_dim_event USING (dim_event_key)
LEFT JOIN prior_dim_country USING (dim_country_key)
GROUP BY ROLLUP (year, sport, noc)
