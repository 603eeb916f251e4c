-- Per date, the entries on which the source and the standing star agree or differ.
WITH source_entries AS (
    SELECT id, date_id, event, team AS country, true AS in_source,
        first(medal ORDER BY load_no DESC, medal DESC NULLS LAST) AS source_medal
    FROM source_data GROUP BY ALL
),
gold_entries AS (
    SELECT id, date_id, event, country, true AS in_gold, max(medal) AS gold_medal
    FROM prior_fact
    JOIN prior_dim_athlete USING (dim_athlete_key)
    JOIN prior_dim_date USING (dim_date_key)
    JOIN prior_dim_event USING (dim_event_key)
    JOIN prior_dim_country USING (dim_country_key)
    GROUP BY ALL
)
SELECT date_id,
    count(*) FILTER (in_source AND in_gold AND source_medal IS NOT DISTINCT FROM gold_medal)
        AS agreeing,
    count(*) FILTER (in_source AND in_gold AND source_medal IS DISTINCT FROM gold_medal)
        AS medal_differs,
    count(*) FILTER (in_gold IS NULL) AS source_only,
    count(*) FILTER (in_source IS NULL) AS gold_only
FROM source_entries FULL JOIN gold_entries USING (id, date_id, event, country)
WHERE id IS NOT NULL AND date_id IS NOT NULL AND event IS NOT NULL AND country IS NOT NULL
GROUP BY date_id
