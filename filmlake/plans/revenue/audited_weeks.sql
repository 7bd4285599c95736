-- uses: filed_weeks
SELECT year, week, date,
       CAST(CASE sign(isoyear(date) - year(date)) WHEN -1 THEN 0 WHEN 1 THEN 53 ELSE week(date) END AS INTEGER) AS monday_week,
       tuesday AS week_tuesday,
       tuesday IS NULL OR year <> year(date) OR month(tuesday) <> month(date) AS misfiled,
       count(*) AS report_count
FROM revenue_reports LEFT JOIN filed_weeks USING (year, week)
WHERE date IS NOT NULL
GROUP BY ALL
