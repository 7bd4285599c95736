-- The links that a whole catalogue load is asked to make, with whether their film exists.
-- uses: added_films, added_details, collections_with_films
SELECT DISTINCT known.film_id, collection_id,
       known.film_id IN (SELECT film_id FROM films UNION ALL SELECT film_id FROM added_films) AS has_film
FROM (SELECT imdb_reference, unnest(collections) AS name FROM film_feed) AS entries
JOIN (SELECT film_id, imdb_reference FROM details UNION ALL SELECT film_id, imdb_reference FROM added_details) AS known
     USING (imdb_reference)
JOIN collections_with_films AS named ON fold(named.name) = fold(entries.name)
