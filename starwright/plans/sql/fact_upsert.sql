-- The standing fact after merging the whole source on the four keys.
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
),
incoming AS (
    SELECT medal, dim_athlete_key, dim_date_key, dim_event_key, dim_country_key, load_no
    FROM silver
    LEFT JOIN athlete_keys USING (id)
    LEFT JOIN date_keys USING (date_id)
    LEFT JOIN event_keys USING (event)
    LEFT JOIN country_keys USING (country)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dim_athlete_key, dim_date_key, dim_event_key, dim_country_key
        ORDER BY load_no DESC, medal DESC NULLS LAST)
)
SELECT CASE WHEN i.load_no IS NULL THEN s.medal ELSE i.medal END AS medal,
    coalesce(s.dim_athlete_key, i.dim_athlete_key) AS dim_athlete_key,
    coalesce(s.dim_date_key, i.dim_date_key) AS dim_date_key,
    coalesce(s.dim_event_key, i.dim_event_key) AS dim_event_key,
    coalesce(s.dim_country_key, i.dim_country_key) AS dim_country_key
FROM prior_fact s FULL JOIN incoming i
    ON s.dim_athlete_key IS NOT DISTINCT FROM i.dim_athlete_key
    AND s.dim_date_key IS NOT DISTINCT FROM i.dim_date_key
    AND s.dim_event_key IS NOT DISTINCT FROM i.dim_event_key
    AND s.dim_country_key IS NOT DISTINCT FROM i.dim_country_key
