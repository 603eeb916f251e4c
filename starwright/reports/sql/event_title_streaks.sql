-- The runs of consecutive stagings of an event that one nation won.
WITH stagings AS (
    SELECT event, year, row_number() OVER (PARTITION BY event ORDER BY year) AS staging_no
    FROM source_data WHERE event IS NOT NULL AND year IS NOT NULL
    GROUP BY event, year
),
titles AS (
    SELECT DISTINCT event, noc, year, staging_no
    FROM source_data JOIN stagings USING (event, year)
    WHERE medal = 'Gold' AND noc IS NOT NULL
),
marked AS (
    SELECT *, staging_no - row_number() OVER (PARTITION BY event, noc ORDER BY year) AS streak
    FROM titles
)
SELECT event, noc, min(year) AS first_year, max(year) AS last_year, count(*) AS titles
FROM marked
GROUP BY event, noc, streak
HAVING count(*) > 1
