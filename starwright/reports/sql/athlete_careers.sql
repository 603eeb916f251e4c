-- One career summary per athlete.
WITH entries AS (
    SELECT *, CASE WHEN games IS NOT NULL AND event IS NOT NULL THEN [games, event] END AS start
    FROM source_data WHERE id IS NOT NULL
),
main_sports AS (
    SELECT id, sport AS main_sport
    FROM entries WHERE start IS NOT NULL AND sport IS NOT NULL
    GROUP BY id, sport
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY count(DISTINCT start) DESC, sport)
)
SELECT id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT games) AS editions,
    count(DISTINCT start) AS starts,
    count(DISTINCT start) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS podiums,
    main_sport
FROM entries LEFT JOIN main_sports USING (id)
GROUP BY id, main_sport
