SELECT film_id, string_agg(name, ', ' ORDER BY key) AS genres
FROM (SELECT film_id, fold(name) AS key, min(name) AS name
      FROM films_genre JOIN genres ON genres.id = genre_id WHERE name IS NOT NULL GROUP BY ALL)
GROUP BY film_id
