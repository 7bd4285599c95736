-- uses: monthly_gross, seasonal_gross, film_general_info
SELECT 'films' AS object_name, 'table' AS kind, count(*) AS row_count FROM films
UNION ALL SELECT 'details', 'table', count(*) FROM details
UNION ALL SELECT 'ratings', 'table', count(coalesce(imdb, rotten_tomatoes, metacritic)) FROM details
UNION ALL SELECT 'genres', 'table', count(*) FROM genres
UNION ALL SELECT 'films_genre', 'table', count(*) FROM films_genre
UNION ALL SELECT 'persons', 'table', count(*) FROM persons
UNION ALL SELECT 'filmography', 'table', count(*) FROM filmography
UNION ALL SELECT 'award_categories', 'table', count(*) FROM award_categories
UNION ALL SELECT 'nominations', 'table', count(*) FROM nominations
UNION ALL SELECT 'revenue_reports', 'table', count(*) FROM revenue_reports
UNION ALL SELECT unnest(['collections', 'films_collections', 'awards']), 'table', 0
UNION ALL SELECT 'monthly_gross', 'view', count(*) FROM monthly_gross
UNION ALL SELECT 'seasonal_gross', 'view', count(*) FROM seasonal_gross
UNION ALL SELECT 'film_general_info', 'view', count(*) FROM film_general_info
