SELECT DISTINCT genre_id
FROM details JOIN films USING (film_id) JOIN films_genre USING (film_id) JOIN genres ON genres.id = genre_id
WHERE description <> '' AND year < 2025
