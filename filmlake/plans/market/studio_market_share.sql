-- uses: film_gross
SELECT *, gross / nullif(sum(gross) OVER (PARTITION BY year), 0) AS market_share,
       CAST(rank() OVER (PARTITION BY year ORDER BY gross DESC) AS INTEGER) AS place
FROM (SELECT year, upper(studio) AS studio, count(*) AS film_count, CAST(sum(gross) AS BIGINT) AS gross
      FROM films JOIN film_gross USING (film_id) LEFT JOIN details USING (film_id) GROUP BY ALL)
