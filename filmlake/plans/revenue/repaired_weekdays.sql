SELECT id, date, day_of_week AS old_day_of_week, dayname(date) AS day_of_week, created_at,
       TIMESTAMP '2027-01-07 00:00:00' AS updated_at
FROM revenue_reports
WHERE revenue_reports.day_of_week IS DISTINCT FROM dayname(date)
