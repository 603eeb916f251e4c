-- Every source row with its body mass index, and with the team called country.
SELECT date_id, day, month, year, id, name, sex, age, height, weight,
    team AS country, noc, games, season, city, sport, event, medal, load_no,
    weight / nullif((height / 100) * (height / 100), 0) AS bmi
FROM source_data
