-- Least-squares weights for the measurements that have only a height.
WITH measurements AS (
    SELECT DISTINCT id, year, sport, sex, height, weight
    FROM source_data WHERE height BETWEEN 120 AND 230
),
examples AS (SELECT * FROM measurements WHERE weight BETWEEN 25 AND 220),
overall AS (
    SELECT regr_intercept(weight, height) AS intercept, regr_slope(weight, height) AS slope
    FROM examples HAVING count(DISTINCT height) > 1
),
grouped AS (
    SELECT sport, sex,
        regr_intercept(weight, height) AS intercept, regr_slope(weight, height) AS slope
    FROM examples GROUP BY sport, sex HAVING count(*) >= 20 AND count(DISTINCT height) > 1
)
SELECT id, year, m.sport, m.sex, height,
    CASE WHEN g.slope IS NULL THEN 'all' ELSE 'group' END AS fitted_on,
    coalesce(g.intercept + g.slope * height, o.intercept + o.slope * height) AS predicted_weight,
    predicted_weight / ((height / 100) * (height / 100)) AS predicted_bmi
FROM measurements m
LEFT JOIN grouped g ON g.sport IS NOT DISTINCT FROM m.sport AND g.sex IS NOT DISTINCT FROM m.sex
LEFT JOIN overall o ON true
WHERE weight IS NULL
