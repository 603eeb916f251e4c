-- Per dimension, the range and gaps of its keys and its null and repeated members.
SELECT 'athlete' AS dimension, count(*) AS row_count, min(k) AS min_key, max(k) AS max_key,
    count(*) FILTER (next_key - 1 > k) AS key_gaps, count(*) - count(id) AS null_members,
    count(DISTINCT id) FILTER (copies > 1) AS repeated_members
FROM (
    SELECT id, dim_athlete_key AS k, count(*) OVER (PARTITION BY id) AS copies,
        lead(dim_athlete_key) OVER (ORDER BY dim_athlete_key) AS next_key
    FROM prior_dim_athlete
)
UNION ALL
SELECT 'date' AS dimension, count(*) AS row_count, min(k) AS min_key, max(k) AS max_key,
    count(*) FILTER (next_key - 1 > k) AS key_gaps, count(*) - count(date_id) AS null_members,
    count(DISTINCT date_id) FILTER (copies > 1) AS repeated_members
FROM (
    SELECT date_id, dim_date_key AS k, count(*) OVER (PARTITION BY date_id) AS copies,
        lead(dim_date_key) OVER (ORDER BY dim_date_key) AS next_key
    FROM prior_dim_date
)
UNION ALL
SELECT 'event' AS dimension, count(*) AS row_count, min(k) AS min_key, max(k) AS max_key,
    count(*) FILTER (next_key - 1 > k) AS key_gaps, count(*) - count(event) AS null_members,
    count(DISTINCT event) FILTER (copies > 1) AS repeated_members
FROM (
    SELECT event, dim_event_key AS k, count(*) OVER (PARTITION BY event) AS copies,
        lead(dim_event_key) OVER (ORDER BY dim_event_key) AS next_key
    FROM prior_dim_event
)
UNION ALL
SELECT 'country' AS dimension, count(*) AS row_count, min(k) AS min_key, max(k) AS max_key,
    count(*) FILTER (next_key - 1 > k) AS key_gaps, count(*) - count(country) AS null_members,
    count(DISTINCT country) FILTER (copies > 1) AS repeated_members
FROM (
    SELECT country, dim_country_key AS k, count(*) OVER (PARTITION BY country) AS copies,
        lead(dim_country_key) OVER (ORDER BY dim_country_key) AS next_key
    FROM prior_dim_country
)
