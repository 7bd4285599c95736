WITH ranked AS (
    SELECT film_id, row_number() OVER (ORDER BY year, film_id) AS by_year, row_number() OVER (ORDER BY film_id) AS by_key FROM films
), used AS (
    SELECT 'films' AS table_name, film_id FROM films
    UNION ALL SELECT 'details', film_id FROM details
    UNION ALL SELECT 'films_genre', film_id FROM films_genre
    UNION ALL SELECT 'filmography', film_id FROM filmography
    UNION ALL SELECT 'nominations', film_id FROM nominations
    UNION ALL SELECT 'revenue_reports', film_id FROM revenue_reports
)
SELECT table_name, coalesce(taken.film_id, used.film_id) AS film_id, used.film_id AS old_film_id, count(*) AS row_count
FROM used
LEFT JOIN ranked AS own ON own.film_id = used.film_id
LEFT JOIN ranked AS taken ON taken.by_key = own.by_year
GROUP BY ALL
