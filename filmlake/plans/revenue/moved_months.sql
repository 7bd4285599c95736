-- uses: filed_weeks, monthly_gross, corrected_reports, ingested_reports
WITH reports AS (
    SELECT * FROM revenue_reports ANTI JOIN corrected_reports USING (id)
    UNION ALL BY NAME
    SELECT corrected_reports.*, country FROM corrected_reports JOIN revenue_reports USING (id)
    UNION ALL BY NAME
    SELECT * FROM ingested_reports
), totals AS (
    SELECT film_id, upper(country) AS country, year, CAST(month(tuesday) AS INTEGER) AS month,
           CAST(sum(gross_profit) AS BIGINT) AS takings, max(gross_up_to_date) AS total
    FROM reports LEFT JOIN filed_weeks USING (year, week)
    GROUP BY ALL
), rebuilt AS (
    SELECT film_id, country, year, month,
           CASE sign(total - previous) WHEN 1 THEN total - previous WHEN -1 THEN takings WHEN 0 THEN NULL ELSE total END
    FROM totals
    LEFT JOIN (SELECT film_id, country, year, month + 1 AS month, total AS previous FROM totals) USING (film_id, country, year, month)
)
SELECT film_id, country, year, month, if(count(*) = 2, 'changed', min(side)) AS outcome,
       max(monthly_gross) FILTER (side = 'removed') AS gross_before, max(monthly_gross) FILTER (side = 'added') AS gross_after
FROM (SELECT *, 'removed' AS side FROM monthly_gross UNION ALL SELECT *, 'added' FROM rebuilt)
GROUP BY film_id, country, year, month
HAVING count(*) = 1 OR gross_before IS DISTINCT FROM gross_after
