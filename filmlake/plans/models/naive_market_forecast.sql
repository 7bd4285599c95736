-- Each market's months of 2025, predicted by the same month of 2024.
SELECT upper(country) AS country, month,
       CAST(sum(if(year(date) = 2025 AND month(date) = month, gross_profit, 0)) AS BIGINT) AS actual_gross,
       CAST(sum(if(year(date) = 2024 AND month(date) = month, gross_profit, 0)) AS BIGINT) AS naive
FROM revenue_reports, range(1, 13) AS months(month)
GROUP BY 1, 2
HAVING year(min(date)) < 2025
