-- uses: run_totals
SELECT *, total_gross / nullif(opening_gross, 0) AS multiplier
FROM (SELECT film_id, upper(country) AS country, max(gross_up_to_date) AS opening_gross, max(screens) AS opening_screens
      FROM revenue_reports WHERE days_in_theaters BETWEEN 1 AND 7 GROUP BY ALL)
JOIN run_totals USING (film_id, country)
