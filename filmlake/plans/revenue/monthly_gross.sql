-- uses: totals_with_previous
SELECT film_id, country, year, month,
       CASE sign(running_total - previous_total)
            WHEN 1 THEN running_total - previous_total WHEN -1 THEN period_gross WHEN 0 THEN NULL
            ELSE running_total END AS monthly_gross
FROM totals_with_previous
