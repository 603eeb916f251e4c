-- The source rows with at least one fault, and their four flags.
WITH flagged AS (
    SELECT *,
        id IS NULL OR date_id IS NULL OR event IS NULL OR team IS NULL AS missing_key,
        NOT coalesce(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND CASE
            WHEN month IN (4, 6, 9, 11) THEN 30
            WHEN month <> 2 THEN 31
            WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
            ELSE 28
        END, false) AS bad_date,
        coalesce(height <= 0, false) OR coalesce(weight <= 0, false) AS bad_measure,
        medal IS NOT NULL AND medal NOT IN ('Gold', 'Silver', 'Bronze') AS bad_medal
    FROM source_data
)
SELECT * FROM flagged WHERE missing_key OR bad_date OR bad_measure OR bad_medal
