-- The share of each debut cohort that appears in each year of its season.
WITH appearances AS (
    SELECT DISTINCT season, id, year FROM source_data
    WHERE COLUMNS('^(season|id|year)$') IS NOT NULL
),
debuts AS (SELECT season, id, min(year) AS debut_year FROM appearances GROUP BY ALL),
cohorts AS (SELECT season, debut_year, count(*) AS cohort_size FROM debuts GROUP BY ALL)
SELECT season, debut_year, year, count(*) AS athletes, cohort_size,
    count(*) / cohort_size AS return_share
FROM appearances JOIN debuts USING (season, id) JOIN cohorts USING (season, debut_year)
GROUP BY season, debut_year, year, cohort_size
