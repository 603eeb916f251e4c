-- Per dimension, the facts whose key resolves, is null or is unknown, and the unused members.
SELECT 'athlete' AS dimension, count(d.dim_athlete_key) AS resolved_rows,
    count(*) - count(f.dim_athlete_key) AS null_rows,
    count(f.dim_athlete_key) - count(d.dim_athlete_key) AS orphan_rows,
    count(DISTINCT f.dim_athlete_key) - count(DISTINCT d.dim_athlete_key) AS orphan_keys,
    (SELECT count(*) FROM prior_dim_athlete) - count(DISTINCT d.dim_athlete_key) AS unused_members
FROM prior_fact f LEFT JOIN prior_dim_athlete d ON f.dim_athlete_key = d.dim_athlete_key
UNION ALL
SELECT 'date' AS dimension, count(d.dim_date_key) AS resolved_rows,
    count(*) - count(f.dim_date_key) AS null_rows,
    count(f.dim_date_key) - count(d.dim_date_key) AS orphan_rows,
    count(DISTINCT f.dim_date_key) - count(DISTINCT d.dim_date_key) AS orphan_keys,
    (SELECT count(*) FROM prior_dim_date) - count(DISTINCT d.dim_date_key) AS unused_members
FROM prior_fact f LEFT JOIN prior_dim_date d ON f.dim_date_key = d.dim_date_key
UNION ALL
SELECT 'event' AS dimension, count(d.dim_event_key) AS resolved_rows,
    count(*) - count(f.dim_event_key) AS null_rows,
    count(f.dim_event_key) - count(d.dim_event_key) AS orphan_rows,
    count(DISTINCT f.dim_event_key) - count(DISTINCT d.dim_event_key) AS orphan_keys,
    (SELECT count(*) FROM prior_dim_event) - count(DISTINCT d.dim_event_key) AS unused_members
FROM prior_fact f LEFT JOIN prior_dim_event d ON f.dim_event_key = d.dim_event_key
UNION ALL
SELECT 'country' AS dimension, count(d.dim_country_key) AS resolved_rows,
    count(*) - count(f.dim_country_key) AS null_rows,
    count(f.dim_country_key) - count(d.dim_country_key) AS orphan_rows,
    count(DISTINCT f.dim_country_key) - count(DISTINCT d.dim_country_key) AS orphan_keys,
    (SELECT count(*) FROM prior_dim_country) - count(DISTINCT d.dim_country_key) AS unused_members
FROM prior_fact f LEFT JOIN prior_dim_country d ON f.dim_country_key = d.dim_country_key
