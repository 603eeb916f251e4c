-- The distinct facts with a null key, and whether a complete fact supersedes them.
WITH facts AS (
    SELECT *, count(*) AS copies FROM prior_fact GROUP BY ALL
),
complete AS (
    SELECT * FROM prior_fact WHERE COLUMNS('_key$') IS NOT NULL
),
shadows AS (
    SELECT * REPLACE (NULL::BIGINT AS dim_athlete_key) FROM complete
    UNION
    SELECT * REPLACE (NULL::BIGINT AS dim_date_key) FROM complete
    UNION
    SELECT * REPLACE (NULL::BIGINT AS dim_event_key) FROM complete
    UNION
    SELECT * REPLACE (NULL::BIGINT AS dim_country_key) FROM complete
)
SELECT f.*, coalesce(s.verdict, 'kept') AS verdict
FROM facts f LEFT JOIN (SELECT *, 'superseded' AS verdict FROM shadows) s
    ON s.medal IS NOT DISTINCT FROM f.medal
    AND s.dim_athlete_key IS NOT DISTINCT FROM f.dim_athlete_key
    AND s.dim_date_key IS NOT DISTINCT FROM f.dim_date_key
    AND s.dim_event_key IS NOT DISTINCT FROM f.dim_event_key
    AND s.dim_country_key IS NOT DISTINCT FROM f.dim_country_key
WHERE f.dim_athlete_key IS NULL OR f.dim_date_key IS NULL
    OR f.dim_event_key IS NULL OR f.dim_country_key IS NULL
