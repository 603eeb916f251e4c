-- The facts that the source rows at or below the mark insert or update.
WITH mark AS (
    SELECT max(last_load) AS last_load FROM watermark_table WHERE source_name = 'source_data'
),
behind AS (SELECT *, team AS country FROM source_data, mark WHERE date_id <= last_load),
athlete_keys AS (
    SELECT id, min(dim_athlete_key) AS dim_athlete_key FROM prior_dim_athlete GROUP BY id
    UNION ALL
    SELECT id, (SELECT coalesce(max(dim_athlete_key), 0) FROM prior_dim_athlete)
        + row_number() OVER (ORDER BY id)
    FROM (SELECT id FROM behind EXCEPT SELECT id FROM prior_dim_athlete)
    WHERE id IS NOT NULL
),
date_keys AS (
    SELECT date_id, min(dim_date_key) AS dim_date_key FROM prior_dim_date GROUP BY date_id
    UNION ALL
    SELECT date_id, (SELECT coalesce(max(dim_date_key), 0) FROM prior_dim_date)
        + row_number() OVER (ORDER BY date_id)
    FROM (SELECT date_id FROM behind EXCEPT SELECT date_id FROM prior_dim_date)
    WHERE date_id IS NOT NULL
),
event_keys AS (
    SELECT event, min(dim_event_key) AS dim_event_key FROM prior_dim_event GROUP BY event
    UNION ALL
    SELECT event, (SELECT coalesce(max(dim_event_key), 0) FROM prior_dim_event)
        + row_number() OVER (ORDER BY event)
    FROM (SELECT event FROM behind EXCEPT SELECT event FROM prior_dim_event)
    WHERE event IS NOT NULL
),
country_keys AS (
    SELECT country, min(dim_country_key) AS dim_country_key FROM prior_dim_country GROUP BY country
    UNION ALL
    SELECT country, (SELECT coalesce(max(dim_country_key), 0) FROM prior_dim_country)
        + row_number() OVER (ORDER BY country)
    FROM (SELECT country FROM behind EXCEPT SELECT country FROM prior_dim_country)
    WHERE country IS NOT NULL
),
incoming AS (
    SELECT medal, dim_athlete_key, dim_date_key, dim_event_key, dim_country_key, load_no
    FROM behind
    LEFT JOIN athlete_keys USING (id)
    LEFT JOIN date_keys USING (date_id)
    LEFT JOIN event_keys USING (event)
    LEFT JOIN country_keys USING (country)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dim_athlete_key, dim_date_key, dim_event_key, dim_country_key
        ORDER BY load_no DESC, medal DESC NULLS LAST)
)
SELECT DISTINCT i.* EXCLUDE (load_no),
    CASE WHEN s.is_stored THEN 'updated' ELSE 'inserted' END AS action
FROM incoming i LEFT JOIN (SELECT *, true AS is_stored FROM prior_fact) s
    ON s.dim_athlete_key IS NOT DISTINCT FROM i.dim_athlete_key
    AND s.dim_date_key IS NOT DISTINCT FROM i.dim_date_key
    AND s.dim_event_key IS NOT DISTINCT FROM i.dim_event_key
    AND s.dim_country_key IS NOT DISTINCT FROM i.dim_country_key
WHERE s.is_stored IS NULL OR s.medal IS DISTINCT FROM i.medal
