-- The standing country dimension after a type 1 upsert of the whole source.
WITH silver AS (
    SELECT *, team AS country, weight / nullif((height / 100) * (height / 100), 0) AS bmi
    FROM source_data
),
country_members AS (
    SELECT * FROM silver
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country
        ORDER BY date_id DESC NULLS LAST, load_no DESC NULLS LAST, noc DESC NULLS LAST)
)
SELECT s.dim_country_key, m.country, m.noc
FROM prior_dim_country s JOIN country_members m ON s.country IS NOT DISTINCT FROM m.country
UNION ALL
SELECT s.*
FROM prior_dim_country s ANTI JOIN country_members m ON s.country IS NOT DISTINCT FROM m.country
UNION ALL
SELECT (SELECT coalesce(max(dim_country_key), 0) FROM prior_dim_country)
        + row_number() OVER (ORDER BY m.country NULLS FIRST),
    m.country, m.noc
FROM country_members m ANTI JOIN prior_dim_country s ON s.country IS NOT DISTINCT FROM m.country
