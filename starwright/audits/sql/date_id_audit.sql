-- Per date id, its form and the calendar dates that come with it.
WITH triples AS (
    SELECT date_id, day, month, year, count(*) AS n,
        coalesce(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND CASE
            WHEN month IN (4, 6, 9, 11) THEN 30
            WHEN month <> 2 THEN 31
            WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
            ELSE 28
        END, false) AS is_valid
    FROM source_data
    GROUP BY date_id, day, month, year
),
dated AS (SELECT *, CASE WHEN is_valid THEN make_date(year, month, day) END AS date FROM triples)
SELECT date_id, sum(n)::BIGINT AS row_count,
    coalesce(regexp_full_match(date_id, 'DT[0-9]{5}'), false) AS well_formed,
    count(*) AS calendar_variants,
    coalesce(sum(n) FILTER (NOT is_valid), 0)::BIGINT AS invalid_rows,
    first(date ORDER BY n DESC, date) FILTER (is_valid) AS usual_date
FROM dated
GROUP BY date_id
