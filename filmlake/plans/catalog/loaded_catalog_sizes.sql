-- uses: added_films, added_details, added_genre_links, added_persons, added_credits, collections_with_films, latest_scores
WITH all_details AS (
    SELECT film_id, imdb_reference, coalesce(imdb, rotten_tomatoes, metacritic) AS score FROM details
    UNION ALL SELECT film_id, imdb_reference, NULL FROM added_details
), links AS (
    SELECT DISTINCT film_id, fold(name)
    FROM (SELECT imdb_reference, unnest(collections) AS name FROM film_feed) JOIN all_details USING (imdb_reference)
    WHERE name IS NOT NULL AND film_id IN (SELECT film_id FROM films UNION ALL SELECT film_id FROM added_films)
), sizes(table_name, rows_before, added) AS (
    SELECT 'films', count(*), (SELECT count(*) FROM added_films) FROM films
    UNION ALL SELECT 'details', count(*), (SELECT count(*) FROM added_details) FROM details
    UNION ALL SELECT 'ratings', count(score), count(last_line_id) FILTER (score IS NULL)
              FROM all_details LEFT JOIN latest_scores USING (imdb_reference)
    UNION ALL SELECT 'genres', count(*), (SELECT count(DISTINCT genre_id) FROM added_genre_links WHERE is_new) FROM genres
    UNION ALL SELECT 'films_genre', count(*), (SELECT count(*) FROM added_genre_links) FROM films_genre
    UNION ALL SELECT 'persons', count(*), (SELECT count(*) FROM added_persons) FROM persons
    UNION ALL SELECT 'filmography', count(*), (SELECT count(*) FROM added_credits) FROM filmography
    UNION ALL SELECT 'collections', 0, count(DISTINCT id) FROM collections_with_films
    UNION ALL SELECT 'films_collections', 0, count(*) FROM links
)
SELECT table_name, rows_before, rows_before + added AS rows_after FROM sizes
