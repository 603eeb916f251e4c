-- The sports ranked by their number of distinct events.
SELECT sport, count(DISTINCT event) AS total_events,
    (row_number() OVER (ORDER BY count(DISTINCT event) DESC, sport NULLS FIRST))::INTEGER AS place
FROM source_data
GROUP BY sport
