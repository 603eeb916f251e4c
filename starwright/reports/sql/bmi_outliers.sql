-- The measurements more than three interquartile ranges outside their sport and sex.
WITH measurements AS (
    SELECT DISTINCT sport, sex, id, height, weight,
        weight / ((height / 100) * (height / 100)) AS bmi
    FROM source_data
    WHERE height <> 0 AND COLUMNS('^(sport|sex|id|weight)$') IS NOT NULL
),
quartiles AS (
    SELECT sport, sex,
        list(bmi ORDER BY bmi)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(bmi ORDER BY bmi)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM measurements GROUP BY sport, sex HAVING count(*) >= 20
)
SELECT * FROM measurements JOIN quartiles USING (sport, sex)
WHERE bmi < q1 - 3 * (q3 - q1) OR bmi > q3 + 3 * (q3 - q1)
