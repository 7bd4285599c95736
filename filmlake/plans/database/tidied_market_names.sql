SELECT id, upper(trim(country, ' ')) AS country, date, dayname(date) AS day_of_week, created_at,
       TIMESTAMP '2027-01-07 00:00:00' AS updated_at
FROM revenue_reports AS stored
WHERE stored.country <> upper(trim(stored.country, ' '))
