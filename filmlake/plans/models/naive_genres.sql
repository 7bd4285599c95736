-- The held-out and the unlabelled films, each with the commonest training genre.
WITH described AS (
    SELECT film_id, year, genre_id
    FROM details JOIN films USING (film_id)
    LEFT JOIN (SELECT DISTINCT film_id, genre_id FROM films_genre JOIN genres ON genres.id = genre_id) USING (film_id)
    WHERE description <> ''
)
SELECT film_id, count(genre_id) AS label_count, (SELECT mode(genre_id) FROM described WHERE year < 2025) AS naive
FROM described
WHERE year >= 2025 OR genre_id IS NULL
GROUP BY film_id
