SELECT *, gross / nullif(sum(gross) OVER (PARTITION BY country), 0) AS week_share
FROM (SELECT upper(country) AS country, dayname(date) AS day_of_week, count(*) AS report_count, CAST(sum(gross_profit) AS BIGINT) AS gross
      FROM revenue_reports WHERE date IS NOT NULL AND date_comment IS NULL GROUP BY ALL)
