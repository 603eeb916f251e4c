-- The body mass index of medallists and other athletes by sport and sex.
WITH pairs AS (
    SELECT sport, id, count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) > 0 AS medallist
    FROM prior_fact
    JOIN prior_dim_athlete USING (dim_athlete_key)
    JOIN prior_dim_event USING (dim_event_key)
    WHERE sport IS NOT NULL AND id IS NOT NULL
    GROUP BY ALL
),
profiles AS (
    SELECT id, sex, bmi FROM prior_dim_athlete
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY dim_athlete_key)
)
SELECT sport, sex, medallist, count(*) AS athletes, avg(bmi) AS mean_bmi, median(bmi) AS median_bmi
FROM pairs JOIN profiles USING (id)
WHERE bmi BETWEEN 10 AND 70
GROUP BY ALL
