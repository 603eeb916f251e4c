-- The CSV record of every row of the country, event and date dimensions.
SELECT 'country' AS dimension, dim_country_key AS surrogate_key, concat(
    CASE WHEN country = '' OR regexp_matches(country, '[,"\r\n]')
        THEN '"' || replace(country, '"', '""') || '"' ELSE country END, ',',
    CASE WHEN noc = '' OR regexp_matches(noc, '[,"\r\n]')
        THEN '"' || replace(noc, '"', '""') || '"' ELSE noc END, ',',
    dim_country_key) AS csv_record
FROM prior_dim_country
UNION ALL
SELECT 'event', dim_event_key, concat(
    CASE WHEN event = '' OR regexp_matches(event, '[,"\r\n]')
        THEN '"' || replace(event, '"', '""') || '"' ELSE event END, ',',
    CASE WHEN sport = '' OR regexp_matches(sport, '[,"\r\n]')
        THEN '"' || replace(sport, '"', '""') || '"' ELSE sport END, ',',
    dim_event_key)
FROM prior_dim_event
UNION ALL
SELECT 'date', dim_date_key, concat(
    CASE WHEN date_id = '' OR regexp_matches(date_id, '[,"\r\n]')
        THEN '"' || replace(date_id, '"', '""') || '"' ELSE date_id END, ',',
    day, ',', month, ',', year, ',', dim_date_key)
FROM prior_dim_date
