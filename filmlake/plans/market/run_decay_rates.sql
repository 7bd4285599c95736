SELECT film_id, country, count(*) AS week_count,
       exp(covar_pop(ln(gross), weeks_in_theaters) / var_pop(weeks_in_theaters)) AS weekly_hold,
       first(weeks_in_theaters ORDER BY gross DESC, weeks_in_theaters) AS peak_week
FROM (SELECT film_id, upper(country) AS country, weeks_in_theaters, sum(gross_profit) AS gross
      FROM revenue_reports WHERE weeks_in_theaters >= 1 GROUP BY ALL HAVING gross > 0)
GROUP BY film_id, country
HAVING count(*) >= 3
