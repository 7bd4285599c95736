WITH texts AS (
    SELECT DISTINCT name AS search_text, fold(name) AS piece
    FROM awards ANTI JOIN details ON imdb_reference = const
    WHERE lower(is_title) = 'true' AND name <> ''
), titles AS (
    SELECT film_id, fold(name) AS local, fold(original_name) AS original FROM films
)
SELECT search_text, count(film_id) AS match_count, min(film_id) AS first_film_id
FROM texts LEFT JOIN titles ON contains(local, piece) OR contains(original, piece)
GROUP BY search_text
