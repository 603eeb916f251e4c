-- The share of starts that end on the podium, by sport and five-year age band.
WITH starts AS (
    SELECT sport, age, bool_or(medal IN ('Gold', 'Silver', 'Bronze')) AS is_podium
    FROM source_data
    WHERE age BETWEEN 10 AND 79 AND COLUMNS('^(sport|id|games|event)$') IS NOT NULL
    GROUP BY sport, id, games, event, age
)
SELECT sport, age // 5 * 5 AS age_from, count(*) AS starts, count(*) FILTER (is_podium) AS podiums,
    count(*) FILTER (is_podium) / count(*) AS podium_rate
FROM starts
GROUP BY 1, 2
