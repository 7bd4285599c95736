-- uses: collections_with_films, film_gross
WITH links AS (
    SELECT DISTINCT named.name, details.film_id
    FROM (SELECT imdb_reference, unnest(collections) AS name FROM film_feed) AS entries
    JOIN details USING (imdb_reference)
    JOIN collections_with_films AS named ON fold(named.name) = fold(entries.name)
)
SELECT name, count(*) AS film_count, CAST(sum(gross) AS BIGINT) AS total_gross,
       first(film_id ORDER BY gross DESC, film_id) FILTER (gross IS NOT NULL) AS top_film_id
FROM links LEFT JOIN film_gross USING (film_id)
GROUP BY name
