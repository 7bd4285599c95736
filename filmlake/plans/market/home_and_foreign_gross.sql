-- uses: run_totals
SELECT *, gross / nullif(sum(gross) OVER (PARTITION BY market), 0) AS market_share, origin = market AS is_home
FROM (SELECT run_totals.country AS market, upper(films.country) AS origin, count(*) AS film_count, CAST(sum(total_gross) AS BIGINT) AS gross
      FROM run_totals JOIN films USING (film_id) GROUP BY ALL)
