-- The business keys that come with several sets of attributes.
WITH offers AS (
    SELECT 'athlete' AS dimension, id::VARCHAR AS business_key, date_id, load_no,
        [name, sex, age::VARCHAR, height::VARCHAR, weight::VARCHAR] AS attributes
    FROM source_data
    UNION ALL
    SELECT 'date', date_id, date_id, load_no, [day, month, year]::VARCHAR[] FROM source_data
    UNION ALL
    SELECT 'event', event, date_id, load_no, [sport] FROM source_data
    UNION ALL
    SELECT 'country', team, date_id, load_no, [noc] FROM source_data
),
ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY dimension, business_key ORDER BY date_id DESC NULLS LAST, load_no DESC
    ) AS recency
    FROM offers
)
SELECT dimension, business_key, count(DISTINCT attributes) AS variants, count(*) AS row_count,
    count(DISTINCT attributes) FILTER (recency = 1) AS latest_variants
FROM ranked
GROUP BY ALL
HAVING variants > 1
