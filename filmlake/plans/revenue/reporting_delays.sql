SELECT country, year, count(*) AS report_count, count(*) FILTER (delay > 7) AS late_count,
       count(*) FILTER (corrected) AS corrected_count,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (SELECT upper(country) AS country, CAST(year(date) AS INTEGER) AS year, updated_at > created_at AS corrected,
             CAST(CAST(created_at AS DATE) - date AS INTEGER) AS delay
      FROM revenue_reports)
WHERE delay IS NOT NULL
GROUP BY country, year
