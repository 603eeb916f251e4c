-- The fact with every member under its smallest key, reduced to one row per four keys.
WITH athletes AS (
    SELECT dim_athlete_key AS stored_key, min(dim_athlete_key) OVER (PARTITION BY id) AS survivor
    FROM prior_dim_athlete WHERE id IS NOT NULL
),
dates AS (
    SELECT dim_date_key AS stored_key, min(dim_date_key) OVER (PARTITION BY date_id) AS survivor
    FROM prior_dim_date WHERE date_id IS NOT NULL
),
events AS (
    SELECT dim_event_key AS stored_key, min(dim_event_key) OVER (PARTITION BY event) AS survivor
    FROM prior_dim_event WHERE event IS NOT NULL
),
countries AS (
    SELECT dim_country_key AS stored_key,
        min(dim_country_key) OVER (PARTITION BY country) AS survivor
    FROM prior_dim_country WHERE country IS NOT NULL
)
SELECT max(medal) AS medal,
    coalesce(athletes.survivor, f.dim_athlete_key) AS dim_athlete_key,
    coalesce(dates.survivor, f.dim_date_key) AS dim_date_key,
    coalesce(events.survivor, f.dim_event_key) AS dim_event_key,
    coalesce(countries.survivor, f.dim_country_key) AS dim_country_key,
    count(*) AS merged_rows
FROM prior_fact f
LEFT JOIN athletes ON athletes.stored_key = f.dim_athlete_key
LEFT JOIN dates ON dates.stored_key = f.dim_date_key
LEFT JOIN events ON events.stored_key = f.dim_event_key
LEFT JOIN countries ON countries.stored_key = f.dim_country_key
GROUP BY 2, 3, 4, 5
