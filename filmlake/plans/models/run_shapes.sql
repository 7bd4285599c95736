SELECT film_id, country, [coalesce(takings[week], 0) / list_sum(map_values(takings)) FOR week IN range(1, 9)] AS shape
FROM (SELECT film_id, country, map(list(weeks_in_theaters), list(gross)) AS takings
      FROM (SELECT film_id, upper(country) AS country, weeks_in_theaters, sum(gross_profit) AS gross
            FROM revenue_reports WHERE gross_profit > 0 AND weeks_in_theaters BETWEEN 1 AND 8 GROUP BY ALL)
      GROUP BY ALL)
