SELECT film_id, upper(country) AS country, max(gross_up_to_date) AS total_gross FROM revenue_reports GROUP BY ALL
