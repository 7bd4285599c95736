WITH orphans AS (
    SELECT 'details' AS table_name, 'film_id' AS column_name, film_id AS missing_key FROM details ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'films_genre', 'film_id', film_id FROM films_genre ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'filmography', 'film_id', film_id FROM filmography ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'nominations', 'film_id', film_id FROM nominations ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'revenue_reports', 'film_id', film_id FROM revenue_reports ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'filmography', 'person_id', person_id FROM filmography ANTI JOIN persons USING (person_id)
    UNION ALL SELECT 'nominations', 'person_id', person_id FROM nominations ANTI JOIN persons USING (person_id)
    UNION ALL SELECT 'films_genre', 'genre_id', CAST(genre_id AS VARCHAR) FROM films_genre ANTI JOIN genres ON genres.id = genre_id
    UNION ALL SELECT 'nominations', 'award_id', award_id FROM nominations ANTI JOIN award_categories ON event_id = award_id
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
