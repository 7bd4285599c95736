-- uses: filed_weeks
SELECT film_id, upper(country) AS country, year, CAST(month(tuesday) AS INTEGER) AS month,
       CAST(sum(gross_profit) AS BIGINT) AS period_gross, max(gross_up_to_date) AS running_total
FROM revenue_reports LEFT JOIN filed_weeks USING (year, week)
GROUP BY ALL
