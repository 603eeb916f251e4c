-- Every stored fact with the columns of its four members.
SELECT prior_fact.*, a.id, a.name, a.sex, a.age, a.height, a.weight, a.bmi,
    d.date_id, d.day, d.month, d.year, e.event, e.sport, c.country, c.noc
FROM prior_fact
LEFT JOIN prior_dim_athlete a USING (dim_athlete_key)
LEFT JOIN prior_dim_date d USING (dim_date_key)
LEFT JOIN prior_dim_event e USING (dim_event_key)
LEFT JOIN prior_dim_country c USING (dim_country_key)
