SELECT country, film_id, gross / sum(gross) OVER market AS share_estimate, CAST(sum(gross) OVER market AS BIGINT) AS country_gross
FROM (SELECT upper(country) AS country, film_id, sum(gross_profit) AS gross FROM revenue_reports WHERE gross_profit > 0 GROUP BY ALL)
WINDOW market AS (PARTITION BY country)
QUALIFY share_estimate >= 0.01
