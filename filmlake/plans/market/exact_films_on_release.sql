SELECT market AS country, year, count(*) AS report_count, count(DISTINCT film_id) AS film_count
FROM (SELECT upper(country) AS market, year, film_id FROM revenue_reports)
GROUP BY CUBE (market, year)
