-- Every source row with the smallest stored key of each of its four members.
WITH silver AS (SELECT *, team AS country FROM source_data),
athlete_keys AS (
    SELECT id, min(dim_athlete_key) AS dim_athlete_key FROM prior_dim_athlete GROUP BY id
),
date_keys AS (
    SELECT date_id, min(dim_date_key) AS dim_date_key FROM prior_dim_date GROUP BY date_id
),
event_keys AS (
    SELECT event, min(dim_event_key) AS dim_event_key FROM prior_dim_event GROUP BY event
),
country_keys AS (
    SELECT country, min(dim_country_key) AS dim_country_key FROM prior_dim_country GROUP BY country
)
SELECT medal, dim_athlete_key, dim_date_key, dim_event_key, dim_country_key,
    id, date_id, event, country
FROM silver
LEFT JOIN athlete_keys USING (id)
LEFT JOIN date_keys USING (date_id)
LEFT JOIN event_keys USING (event)
LEFT JOIN country_keys USING (country)
