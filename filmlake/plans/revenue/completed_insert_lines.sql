-- The feed's insert lines with their defaults and derived columns.
SELECT DISTINCT line_id, id, film_id, country, city,
       CAST(coalesce(year, year(received_at)) AS INTEGER) AS year,
       CAST(coalesce(week, CASE sign(isoyear(received_at) - year(received_at))
                                WHEN -1 THEN 0 WHEN 1 THEN 53 ELSE week(received_at) END) AS INTEGER) AS week,
       date, dayname(date) AS day_of_week, date_comment, days_in_theaters, 'USD' AS currency,
       gross_profit, screens, gross_up_to_date, received_at AS created_at, received_at AS updated_at
FROM revenue_feed
WHERE op = 'insert'
