-- uses: filed_weeks
WITH reports AS (
    SELECT film_id, country, year, week, gross_profit, gross_up_to_date FROM revenue_reports
    UNION ALL
    SELECT * EXCLUDE (line_id)
    FROM (SELECT DISTINCT line_id, film_id, country, year, week, gross_profit, gross_up_to_date FROM revenue_feed WHERE op = 'insert')
    WHERE COLUMNS(*) IS NOT NULL
), totals AS (
    SELECT film_id, upper(country) AS country, year, CAST(month(tuesday) AS INTEGER) AS month,
           CAST(sum(gross_profit) AS BIGINT) AS takings, max(gross_up_to_date) AS total
    FROM reports LEFT JOIN filed_weeks USING (year, week)
    GROUP BY ALL
)
SELECT film_id, country, year, month,
       CASE sign(total - previous) WHEN 1 THEN total - previous WHEN -1 THEN takings WHEN 0 THEN NULL ELSE total END AS monthly_gross
FROM totals
LEFT JOIN (SELECT film_id, country, year, month + 1 AS month, total AS previous FROM totals) USING (film_id, country, year, month)
