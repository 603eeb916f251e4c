-- The ten countries with the most medal rows.
SELECT team AS country, count(medal) AS total_medals,
    (row_number() OVER (ORDER BY count(medal) DESC, team NULLS FIRST))::INTEGER AS place
FROM source_data
GROUP BY team
QUALIFY place <= 10
