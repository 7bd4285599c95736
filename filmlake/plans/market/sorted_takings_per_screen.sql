SELECT upper(country) AS country, year, list(gross_profit / screens ORDER BY gross_profit / screens) AS takings
FROM revenue_reports WHERE screens > 0 GROUP BY ALL
