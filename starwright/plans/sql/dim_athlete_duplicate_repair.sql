-- The fact with every athlete under their smallest key, reduced to one row per four keys.
WITH survivors AS (
    SELECT dim_athlete_key AS stored_key, min(dim_athlete_key) OVER (PARTITION BY id) AS survivor
    FROM prior_dim_athlete WHERE id IS NOT NULL
)
SELECT max(medal) AS medal, coalesce(survivor, f.dim_athlete_key) AS dim_athlete_key,
    dim_date_key, dim_event_key, dim_country_key, count(*) AS merged_rows
FROM prior_fact f LEFT JOIN survivors ON f.dim_athlete_key = stored_key
GROUP BY 2, 3, 4, 5
