-- Every key and reference in the database after a catalogue load, with the parent that it belongs to.
-- uses: added_films, added_details, added_genre_links, added_persons, added_credits, fed_collection_links, latest_scores
WITH all_details AS (FROM details UNION ALL BY NAME FROM added_details),
     all_links AS (FROM films_genre UNION ALL BY NAME FROM added_genre_links),
     all_credits AS (FROM filmography UNION ALL BY NAME FROM added_credits)
SELECT 'films' AS table_name, 'film_id' AS column_name, 'films' AS parent_table, film_id AS key, original_name AS name
FROM (FROM films UNION ALL BY NAME FROM added_films)
UNION ALL SELECT 'persons', 'person_id', 'persons', person_id, name_rus FROM (FROM persons UNION ALL BY NAME FROM added_persons)
UNION ALL SELECT 'award_categories', 'event_id', 'award_categories', event_id, event_name FROM award_categories
UNION ALL SELECT DISTINCT 'collections', 'collection_id', 'collections', collection_id, name FROM collections_with_films
UNION ALL SELECT 'genres', 'id', 'genres', id || '', NULL FROM (SELECT id FROM genres UNION SELECT genre_id FROM added_genre_links)
UNION ALL SELECT 'details', 'film_id', 'films', film_id, NULL FROM all_details
UNION ALL SELECT 'ratings', 'film_id', 'films', film_id, NULL FROM all_details
          WHERE coalesce(imdb, rotten_tomatoes, metacritic) IS NOT NULL OR imdb_reference IN (SELECT imdb_reference FROM latest_scores)
UNION ALL SELECT 'films_genre', 'film_id', 'films', film_id, NULL FROM all_links
UNION ALL SELECT 'films_genre', 'genre_id', 'genres', genre_id || '', NULL FROM all_links
UNION ALL SELECT 'filmography', 'film_id', 'films', film_id, NULL FROM all_credits
UNION ALL SELECT 'filmography', 'person_id', 'persons', person_id, NULL FROM all_credits
UNION ALL SELECT 'films_collections', 'film_id', 'films', film_id, NULL FROM fed_collection_links WHERE has_film
UNION ALL SELECT 'films_collections', 'collection_id', 'collections', collection_id, NULL FROM fed_collection_links WHERE has_film
UNION ALL SELECT 'nominations', 'film_id', 'films', film_id, NULL FROM nominations
UNION ALL SELECT 'nominations', 'award_id', 'award_categories', award_id, NULL FROM nominations
UNION ALL SELECT 'nominations', 'person_id', 'persons', person_id, NULL FROM nominations
UNION ALL SELECT 'revenue_reports', 'film_id', 'films', film_id, NULL FROM revenue_reports
