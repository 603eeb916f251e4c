-- The size of each edition.
SELECT games, count(DISTINCT id) AS athletes,
    count(DISTINCT id) FILTER (sex IN ('F', 'f')) AS women,
    count(DISTINCT noc) AS nations, count(DISTINCT sport) AS sports,
    count(DISTINCT event) AS event_count, women / nullif(athletes, 0) AS women_share
FROM source_data
GROUP BY games
