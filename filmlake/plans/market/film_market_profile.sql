-- uses: film_gross
SELECT film_id, name AS title, year, studio, budget, imdb, rotten_tomatoes, metacritic, gross,
       coalesce(country_count, 0) AS country_count,
       (SELECT count(*) FROM nominations WHERE nominations.film_id = films.film_id) AS nomination_count,
       (SELECT count(*) FROM nominations WHERE nominations.film_id = films.film_id AND award_result ILIKE 'winner') AS win_count
FROM films LEFT JOIN details USING (film_id) LEFT JOIN film_gross USING (film_id)
