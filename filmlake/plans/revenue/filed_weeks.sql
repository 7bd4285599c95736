-- Every filed year and week from 1 to 53 with its Tuesday, counting from the year's first Sunday.
SELECT year, week,
       make_date(year, 1, 1) + CAST((7 - dayofweek(make_date(year, 1, 1))) % 7 + (week - 1) * 7 + 2 AS INTEGER) AS tuesday
FROM (SELECT year FROM revenue_reports
      UNION SELECT year FROM revenue_feed
      UNION SELECT CAST(year(received_at) AS INTEGER) FROM revenue_feed),
     unnest(range(1, 54)) AS weeks(week)
