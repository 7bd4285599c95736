SELECT CAST(received_at AS DATE) AS received_on, upper(country) AS country, count(*) AS line_count,
       count(*) FILTER (op = 'insert') AS insert_count, count(*) FILTER (op = 'update') AS update_count,
       count(*) FILTER (op = 'insert' AND date < CAST(received_at AS DATE) - 7) AS late_count,
       CAST(coalesce(sum(gross_profit) FILTER (op = 'insert'), 0) AS BIGINT) AS inserted_gross
FROM (SELECT DISTINCT * FROM revenue_feed)
GROUP BY ALL
