SELECT DISTINCT line_id, received_at, id, year, week, date, dayname(date) AS day_of_week,
       gross_profit, screens, gross_up_to_date
FROM revenue_feed
WHERE op = 'update' AND id IN (SELECT id FROM revenue_reports)
  AND year BETWEEN 1901 AND 2155 AND week BETWEEN 0 AND 65535
  AND gross_profit >= 0 AND gross_up_to_date >= 0 AND coalesce(screens, 0) >= 0
