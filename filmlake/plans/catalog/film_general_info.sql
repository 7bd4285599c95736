-- uses: genre_lists
WITH directors AS (
    SELECT film_id, fold(name_rus) AS key, min(name_rus) AS name
    FROM filmography JOIN persons USING (person_id) WHERE fold(role_in_team) = 'режиссер' GROUP BY ALL
)
SELECT film_id, name AS title, original_name AS original_title, year, country, genres,
       coalesce((SELECT string_agg(directors.name, ', ' ORDER BY key) FROM directors WHERE directors.film_id = films.film_id), '') AS directors,
       runtime_min || ' мин' AS duration
FROM films LEFT JOIN genre_lists USING (film_id)
