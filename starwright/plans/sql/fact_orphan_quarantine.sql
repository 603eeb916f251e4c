-- The facts with a key that names no dimension row, and the dimensions in which that is so.
SELECT *,
    concat_ws(',',
        if(dim_athlete_key IS NOT NULL
            AND dim_athlete_key NOT IN (SELECT dim_athlete_key FROM prior_dim_athlete),
            'athlete', NULL),
        if(dim_date_key IS NOT NULL
            AND dim_date_key NOT IN (SELECT dim_date_key FROM prior_dim_date),
            'date', NULL),
        if(dim_event_key IS NOT NULL
            AND dim_event_key NOT IN (SELECT dim_event_key FROM prior_dim_event),
            'event', NULL),
        if(dim_country_key IS NOT NULL
            AND dim_country_key NOT IN (SELECT dim_country_key FROM prior_dim_country),
            'country', NULL)
    ) AS broken_keys
FROM prior_fact
WHERE broken_keys <> ''
