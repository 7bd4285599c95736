-- uses: film_gross
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY gross DESC, film_id) AS INTEGER) AS place,
       film_id, name AS title, gross, gross / nullif(sum(gross) OVER (PARTITION BY year), 0) AS year_share
FROM films JOIN film_gross USING (film_id)
QUALIFY place <= 10
