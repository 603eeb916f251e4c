-- Per result column, its nulls, distinct values, range and longest value.
SELECT 'date_id' AS column_name, count(*) AS row_count, count(*) - count(date_id) AS null_count,
    count(DISTINCT date_id) AS distinct_count, min(date_id) AS min_value,
    max(date_id) AS max_value, max(length(date_id))::INTEGER AS max_length
FROM source_data
UNION ALL
SELECT 'day', count(*), count(*) - count(day), count(DISTINCT day),
    min(day)::VARCHAR, max(day)::VARCHAR, max(length(day::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'month', count(*), count(*) - count(month), count(DISTINCT month),
    min(month)::VARCHAR, max(month)::VARCHAR, max(length(month::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'year', count(*), count(*) - count(year), count(DISTINCT year),
    min(year)::VARCHAR, max(year)::VARCHAR, max(length(year::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'id', count(*), count(*) - count(id), count(DISTINCT id),
    min(id)::VARCHAR, max(id)::VARCHAR, max(length(id::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'name', count(*), count(*) - count(name), count(DISTINCT name),
    min(name)::VARCHAR, max(name)::VARCHAR, max(length(name::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'sex', count(*), count(*) - count(sex), count(DISTINCT sex),
    min(sex)::VARCHAR, max(sex)::VARCHAR, max(length(sex::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'age', count(*), count(*) - count(age), count(DISTINCT age),
    min(age)::VARCHAR, max(age)::VARCHAR, max(length(age::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'height', count(*), count(*) - count(height), count(DISTINCT height),
    min(height)::VARCHAR, max(height)::VARCHAR, max(length(height::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'weight', count(*), count(*) - count(weight), count(DISTINCT weight),
    min(weight)::VARCHAR, max(weight)::VARCHAR, max(length(weight::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'team', count(*), count(*) - count(team), count(DISTINCT team),
    min(team)::VARCHAR, max(team)::VARCHAR, max(length(team::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'noc', count(*), count(*) - count(noc), count(DISTINCT noc),
    min(noc)::VARCHAR, max(noc)::VARCHAR, max(length(noc::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'games', count(*), count(*) - count(games), count(DISTINCT games),
    min(games)::VARCHAR, max(games)::VARCHAR, max(length(games::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'season', count(*), count(*) - count(season), count(DISTINCT season),
    min(season)::VARCHAR, max(season)::VARCHAR, max(length(season::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'city', count(*), count(*) - count(city), count(DISTINCT city),
    min(city)::VARCHAR, max(city)::VARCHAR, max(length(city::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'sport', count(*), count(*) - count(sport), count(DISTINCT sport),
    min(sport)::VARCHAR, max(sport)::VARCHAR, max(length(sport::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'event', count(*), count(*) - count(event), count(DISTINCT event),
    min(event)::VARCHAR, max(event)::VARCHAR, max(length(event::VARCHAR))::INTEGER
FROM source_data
UNION ALL
SELECT 'medal', count(*), count(*) - count(medal), count(DISTINCT medal),
    min(medal)::VARCHAR, max(medal)::VARCHAR, max(length(medal::VARCHAR))::INTEGER
FROM source_data
